"""Delete runs of lines that already occurred, found by winnowing over line hashes.

A run counts if it has three lines, or fewer lines with many words: a text or a long passage may well
stand on a single line. Of every such run, the line with the smallest hash is selected as a fingerprint,
so two runs that agree share a fingerprint at the same place, and a long line is always one of its own.
Only fingerprints that occur again are looked at further: the lines before and after them tell which
runs agree, and the later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm.text import free_name, lines, read_documents, stored, words


def fingerprints(hashed: DataFrame, run: int, many: int) -> DataFrame:
    """The selected lines of ``id, version, hashes, sizes``: hash, and the hashes and sizes of the lines around.

    ``around`` begins at line ``first``, has the selected line at ``at`` and holds every run with it. Of
    equal lines in a run the last is selected.
    """
    def selected(length: int):
        windows = F.transform(F.sequence(F.lit(0), F.size("hashes") - length),
                              lambda s: F.slice("hashes", s + 1, F.lit(length)))
        places = F.transform(windows, lambda w, s: F.when(
            counts("sizes", s, length, run, many),
            (s + length - F.array_position(F.reverse(w), F.array_min(w))).cast("int")))
        return F.when(F.size("hashes") >= length, places).otherwise(F.array().cast("array<int>"))

    def near(column: str, p):
        return F.slice(column, F.greatest(p - (run - 1), F.lit(0)) + 1, F.least(p, F.lit(run - 1)) + run)

    places = F.array_compact(F.array_distinct(F.concat(*[selected(n) for n in range(1, run + 1)])))
    chosen = F.transform(places, lambda p: F.struct(
        F.get("hashes", p).alias("selected"), F.greatest(p - (run - 1), F.lit(0)).alias("first"),
        F.least(p, F.lit(run - 1)).alias("at"), near("hashes", p).alias("around"),
        near("sizes", p).alias("sizes_around")))
    return hashed.select("id", "version", F.inline(chosen))


def counts(sizes: str, start: Column, length: int, run: int, many: int) -> Column:
    """Whether ``length`` lines from ``start`` on are enough to be deleted as a repeated run."""
    if length >= run:
        return F.lit(True)
    return sum((F.get(sizes, start + k) for k in range(1, length)), F.get(sizes, start)) > many


def later_runs(documents: DataFrame, run: int, many: int) -> DataFrame:
    """``id, version, runs``: start and length of the runs that occur earlier, by id and line."""
    hashed = documents.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"),
        F.transform(lines("text"), lambda x: F.struct(
            F.xxhash64(x).alias("hash"), F.size(words(x)).alias("size"))).alias("lines")).select(
        "id", "version", F.col("lines.hash").alias("hashes"), F.col("lines.size").alias("sizes"))
    found = stored(fingerprints(hashed, run, many), "line-fingerprints")
    again = found.groupBy("selected").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    near = found.join(again, "selected", "left_semi")

    def windows(length: int):
        inside = [lambda i, k=k: F.get("around", i + k) for k in range(length)]
        starts = F.when(F.size("around") >= length, F.sequence(
            F.greatest(F.col("at") - (length - 1), F.lit(0)), F.least(F.col("at"), F.size("around") - length)))
        enough = F.filter(F.coalesce(starts, F.array().cast("array<int>")),
                          lambda i: counts("sizes_around", i, length, run, many))
        return F.transform(enough, lambda i: F.struct(
            F.xxhash64(*[line(i) for line in inside]).alias("window"),
            F.xxhash64(F.lit(1), *[line(i) for line in inside]).alias("check"),
            (F.col("first") + i).alias("start"), F.lit(length).alias("length")))

    matches = near.select("id", "version", F.inline(F.concat(*[windows(n) for n in range(1, run + 1)])))
    place = F.struct("id", "version", "start")
    first = matches.groupBy("window", "check").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    later = matches.join(first.filter("first != last"), ["window", "check"]).filter(place != F.col("first"))
    return later.groupBy("id", "version").agg(F.collect_set(F.struct("start", "length")).alias("runs"))


def drop_repeated_runs(documents: DataFrame, run: int = 3, many: int = 50) -> DataFrame:
    """Add ``n_lines`` and ``n_removed``, and delete from ``text`` what repeats earlier lines.

    A line goes if it lies in a run that also begins earlier: in a document with a smaller ``doc_id``
    (null first), or further up in the same one. A run is ``run`` neighbouring lines, or fewer that have
    more than ``many`` words together. Of every line at least the first occurrence stays. Only lines with
    a word count; a text that loses some keeps only such lines, any other is returned as it is. Rows that
    repeat both id and text are one document. Null texts stay null.
    """
    documents = documents.drop("n_lines", "n_removed")
    id_, version, runs = (free_name(documents, c) for c in ("id", "version", "runs"))
    found = later_runs(documents, run, many).toDF(id_, version, runs)
    rows = documents.withColumn("n_lines", F.size(lines("text")).cast("long"))
    rows = rows.join(found, rows["doc_id"].eqNullSafe(found[id_])
                     & (F.xxhash64(rows["text"]) == found[version]), "left")
    gone = F.array_distinct(F.flatten(F.transform(
        runs, lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1))))
    removed = F.coalesce(F.size(gone), F.lit(0)).cast("long")
    places = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), gone)
    all_lines = free_name(documents, "lines")
    rows = rows.withColumn(all_lines, F.when(F.col(runs).isNotNull(), lines("text")))
    text = F.when(F.col(runs).isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(places, lambda i: F.get(all_lines, i)), "\n"))
    return rows.select(*[text.alias(c) if c == "text" else rows[c] for c in documents.columns],
                       "n_lines", removed.alias("n_removed"))


def drop_repeated_document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The documents without runs of lines that occurred before."""
    return drop_repeated_runs(read_documents(spark, tables).select("doc_id", "text"))
