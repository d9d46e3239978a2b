"""Exact deduplication over an extendible-hash index kept on shared files.

Every text is entered under a 64-bit key. The directory starts with one bucket for all keys, and
doubles: a bucket with too many bytes is split by the next bit of its keys. Each bucket is thus a key
range, and the task that owns it puts its entries in order of key and text. Texts under one key are a chain,
in which those with equal bytes are copies. The owners write what they found to the bucket's folder. A bucket
that cannot be split further, because one text has very many copies, has several pages with an owner each,
and the first entries of their chains are compared once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich.llm.text import SPACES, free_name, read_documents, whole
from streamenrich.session import new_run_dir

#: Bits of a key that the directory may use: at most 65,536 buckets, so it can be broadcast.
MAX_DEPTH = 16
#: Bytes that one bucket or page holds.
CAPACITY = 32 << 20
#: Bytes of an entry beside its text.
ENTRY = 64


def normalised(text: str = "text"):
    """The text without white space: texts that agree in it are copies."""
    return F.regexp_replace(whole(text), SPACES, "")


def key_of(text: str) -> Column:
    return F.xxhash64(text)


def entries(documents: DataFrame) -> DataFrame:
    """One index entry per document: id, length of the original text, normalised text, key and its ``cell``
    (the finest key range that the directory may tell apart), and the entry's ``size`` in bytes."""
    rows = documents.select("doc_id", F.length(whole("text")).cast("long").alias("n_chars"), normalised().alias("text"))
    return rows.withColumn("key", key_of("text").cast("long")).withColumns({
        "cell": F.shiftrightunsigned("key", 64 - MAX_DEPTH), "size": F.octet_length("text").cast("long") + ENTRY})


def directory(index: DataFrame, capacity: int) -> DataFrame:
    """For each cell in use: the bucket that holds it, and the bucket's pages.

    ``depth`` counts the enclosing ranges that are overfull, which is how often the range was split.
    """
    cells = index.groupBy("cell").agg(F.sum("size").alias("n"))
    ranges = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    prefix = F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)").alias("prefix")
    ranges = ranges.select("cell", "n", "depth", prefix)
    filled = ranges.groupBy("depth", "prefix").agg(F.sum("n").alias("filled"))
    placed = ranges.join(filled, ["depth", "prefix"]).groupBy("cell").agg(
        F.least(F.count_if(F.col("filled") > capacity), F.lit(MAX_DEPTH)).alias("depth"),
        F.max("n").alias("n"))
    bucket = F.expr(f"lpad(bin(shiftright(cell, {MAX_DEPTH} - int(depth))), int(depth), '0')")
    return placed.select("cell", F.concat(F.lit("b"), bucket).alias("bucket"), F.ceil(F.col("n") / capacity).alias("pages"))


def resolve(placed: DataFrame) -> DataFrame:
    """What the owner of each page finds: ``chain`` numbers the different texts under a key, and ``place`` the
    copies of a text, the one that stays first. Where a bucket has more pages, that one keeps its text."""
    owned = placed.repartition("bucket", "page")
    copies = Window.partitionBy("bucket", "page", "key", "text")
    best_first = copies.orderBy(F.desc("n_chars"), F.asc("doc_id"))
    chain = F.dense_rank().over(Window.partitionBy("bucket", "page", "key").orderBy("text"))
    found = owned.select(
        "bucket", "page", "pages", "key", "doc_id", "n_chars", "text", chain.alias("chain"),
        F.row_number().over(best_first).alias("place"), F.first("doc_id").over(best_first).alias("keep_id"),
        F.count("*").over(copies).alias("group_size"))
    return found.withColumn("digest", F.sha2("text", 256)).withColumn(
        "text", F.when((F.col("pages") > 1) & (F.col("place") == 1), F.col("text")))


def write_index(documents: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Write the resolved index of ``documents`` to ``path``, one folder for each bucket, and read it."""
    rows = entries(documents)
    placed = rows.join(F.broadcast(directory(rows.select("cell", "size"), capacity)), "cell").withColumn(
        "page", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("pages")))
    found = resolve(placed)
    found.write.partitionBy("bucket").parquet(path)
    return documents.sparkSession.read.schema(found.drop("bucket").schema).parquet(path)


def find_copies(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per document, with the document of its group that stays.

    Texts are copies if they are equal without white space; nulls count as empty. The one with the
    most characters stays, of equals the one with the smallest ``doc_id`` (a null id before any other).
    Repeated rows are copies of each other, of which one is ``kept``. A task gets
    about ``capacity`` bytes of copies of one text; other columns play no part.
    """
    index = write_index(documents, new_run_dir(documents.sparkSession, "exact-dedup"), capacity)
    result = ["doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")]
    alone = index.filter("pages = 1").withColumn("kept", F.col("place") == 1)
    paged = index.filter("pages > 1")
    heads = paged.filter("place = 1").select("key", "text", "page", "chain", "n_chars", "keep_id", "group_size")
    best = F.min(F.struct((-F.col("n_chars")).alias("rank"), "keep_id", "page")).alias("best")
    texts = heads.groupBy("key", "text").agg(best, F.sum("group_size").alias("group_size"))
    chains = heads.select("key", "text", "page", "chain").join(texts, ["key", "text"]).drop("text")
    merged = paged.drop("keep_id", "group_size").join(chains, ["key", "page", "chain"]).withColumn(
        "kept", (F.col("place") == 1) & (F.col("page") == F.col("best.page"))).withColumn("keep_id", F.col("best.keep_id"))
    return alone.select(*result).union(merged.select(*result))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without copies, all columns unchanged; see ``find_copies``."""
    digest = free_name(documents, "digest")
    kept = find_copies(documents).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
    marked = documents.withColumn(digest, F.sha2(normalised(), 256))
    found = marked.join(kept, marked["doc_id"].eqNullSafe(kept["kept_id"])
                        & (marked[digest] == kept["kept_digest"]), "left_semi")
    return found.dropDuplicates(["doc_id", digest]).drop(digest)


def find_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    return find_copies(read_documents(spark, tables))
