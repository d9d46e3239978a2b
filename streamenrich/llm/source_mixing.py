"""Mix sources to target weights, with integer quotas of equal blocks of words.

The words that a mix takes are counted in blocks. Sainte-Lague apportionment gives each source, and
then each of its shards, a whole number of blocks: the highest quotients ``share / (2k - 1)`` win.
Within a shard the documents lie in a seeded order, and the blocks are taken from its start on, as
often around as the quota asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich.llm.text import SPACES, read_documents, whole, words


def targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add ``target``: the words that each source should give, which sum up to all words there are.

    Sources in the order of their names, null last, weigh ``weights`` in turn. A target stops at
    ``most`` times the source's size. What is cut off is shared out by weight among the others: going
    through the sources by the share at which they stop, one stops if the level reaches its own.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    stop = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(stop / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy())
    level = (everything - F.coalesce(F.sum(stop).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = weighed.withColumn("level", level).withColumn("stop", stop)
    open_level = F.max(F.when(F.col("level") * F.col("weight") < F.col("stop"), F.col("level"))).over(Window.partitionBy())
    return levelled.withColumn("target", F.least("stop", F.coalesce(
        open_level * F.col("weight"), F.col("stop")))).drop("level", "stop", "weight")


def apportion(parties: DataFrame, within: list[str], share: str, seats: Column) -> DataFrame:
    """Add ``quota``: ``seats`` shared out among the rows of each group by Sainte-Lague.

    Only quotients that can lie near the last seat are ranked, about two per row. A divisor that
    certainly gives too few seats bounds them from below, one that gives too many from above.
    """
    group = Window.partitionBy(*within)
    all_shares, n = F.sum(share).over(group), F.count("*").over(group)
    rows = parties.withColumns({"_seats": seats.cast("long"), "_all": all_shares.cast("double"), "_n": n})

    def rounded(total_seats: Column) -> Column:
        part = F.when(F.col("_all") > 0, F.col(share) * total_seats / F.col("_all")).otherwise(0.0)
        return F.floor(F.greatest(part, F.lit(0.0)) + 0.5)

    rows = rows.withColumn("_sure", rounded(F.col("_seats") - F.col("_n") / 2 - 1))
    rows = rows.withColumn("_most", F.greatest(rounded(F.col("_seats") + F.col("_n") / 2 + 1), "_sure"))
    rows = rows.withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    steps = rows.withColumn("_k", F.explode(F.sequence("_sure", "_most")))
    quotient = F.when(F.col("_k") > F.col("_sure"), F.col(share) / (2 * F.col("_k") - 1))
    names = [c for c in parties.columns if c != share]
    rank = F.row_number().over(group.orderBy(quotient.desc_nulls_last(), *names, "_k"))
    won = (F.col("_k") > F.col("_sure")) & (F.col("_rank") <= F.col("_left"))
    return steps.withColumn("_rank", rank).groupBy(*parties.columns).agg(
        (F.first("_sure") + F.count_if(won)).alias("quota"))


def mix(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, block: int = 64,
        shard: int = 8_000_000, seed: int = 1) -> DataFrame:
    """For ``doc_id, source, size``: how many words of each document the mix takes.

    Adds ``source_size``, ``target`` and ``taken``, repeats counted, at most ``most`` times ``size``.
    One row per input row. Documents without words give none. The result depends on the rows and the
    seed alone, not on how they are partitioned. About ``shard`` words are put in order together, so a
    source of any size is spread over tasks. Documents without words have shards of their own, with up to
    about as many documents, for a source may hold any number of them.
    """
    sizes = sizes.select("doc_id", "source", "size")
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") == 0).alias("n_empty"))
    aimed = targets(by_source, weights, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block)
    sources = apportion(aimed, [], "target", blocks).withColumnRenamed("quota", "source_quota")
    sources = sources.withColumnRenamed("source", "_source").withColumns({
        "shards": F.ceil(F.greatest("source_size", F.lit(1)) / shard),
        "empty_shards": F.ceil(F.greatest("n_empty", F.lit(1)) / shard)})
    rows = sizes.join(sources, sizes["source"].eqNullSafe(sources["_source"])).drop("_source")
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = rows.withColumn("place", place).withColumn("shard", F.when(
        F.col("size") == 0, -1 - F.pmod("place", "empty_shards")).otherwise(F.pmod("place", "shards")))
    shards = rows.groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shards, ["source"], "shard_size", F.col("source_quota")).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size",
        (F.col("quota") * block).alias("wanted"))
    rounds = F.when(F.col("shard_size") > 0, F.least(
        F.lit(most), F.floor(F.col("wanted") / F.col("shard_size")))).otherwise(0)
    quotas = quotas.withColumn("rounds", rounds).withColumn("rest", F.when(
        F.col("rounds") < most, F.col("wanted") - F.col("rounds") * F.col("shard_size")).otherwise(0))
    rows = rows.join(quotas, rows["source"].eqNullSafe(quotas["_source"]) & (rows["shard"] == quotas["_shard"]))
    order = Window.partitionBy("source", "shard").orderBy(F.shiftrightunsigned("place", 1), "place", "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    part = F.least("size", F.greatest(F.col("rest") - before, F.lit(0)))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"))


def word_sizes(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "source", F.size(words("text")).cast("long").alias("size"))


def mixed(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, with the same columns.

    A document taken more than once is repeated; one taken in part is cut after that many words. Rows
    with the same ``doc_id`` share one decision, that of the longest.
    """
    taken = mix(word_sizes(documents)).groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.struct("size", "taken")).alias("_mix"))
    rows = documents.join(taken, documents["doc_id"].eqNullSafe(taken["_id"])).filter("_mix.taken > 0")
    rest = F.col("_mix.taken") - F.col("_round") * F.col("_mix.size")
    last = F.ceil(F.col("_mix.taken") / F.col("_mix.size")) - 1
    rows = rows.withColumn("_round", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    pieces = F.split(F.regexp_replace(whole("text"), f"^{SPACES}", ""), r"(?<=[^ \t-\r])(?=[ \t-\r])")
    cut = F.array_join(F.slice(pieces, 1, rest.cast("int")), "")
    text = F.when(rest >= F.col("_mix.size"), F.col("text")).otherwise(cut)
    return rows.withColumn("text", text).select(*[F.col(f"`{c}`") for c in documents.columns])


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix(word_sizes(read_documents(spark, tables)))
