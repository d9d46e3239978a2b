"""Remove passages that occur more than once, by hashes and sorted windows of words.

A passage is a window of ``LENGTH`` words, one beginning at each word. No suffix tree is built:

1. Each window is assigned to a group by the least hashed sequence of ``PREFIX`` words in it. Equal
   windows share it, and so do most neighbours, so a stretch of them needs one row.
2. A group with one stretch holds no repeat. Stretches that agree throughout, by their hashes, are known
   to repeat, and one of them stands for all.
3. What is left is small: stretches that agree in part, such as the edges of a shared passage. Their
   words are fetched, and a task sorts the windows of each group and compares neighbours.
4. The windows of a group too large for a task are hashed at full length and counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm.text import read_documents, stored
from streamenrich.session import ensure_workers_can_import

#: Words of a passage that counts as repeated.
LENGTH = 35
#: Words of the sequences that define the groups.
PREFIX = 5
#: Stretches in a group whose windows one task sorts.
GROUP_SIZE = 5_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def split_words(text: bytes) -> list[bytes]:
    return text.split()


def text_bytes(text: pa.StringScalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def span_hashes(words: list[bytes]):
    """A function of ``(first, length)`` arrays that hashes spans of the words in constant time."""
    from xxhash import xxh64_intdigest

    with np.errstate(over="ignore"):
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        power = np.cumprod(np.full(len(words), _BASE, np.uint64))
        inverse = np.cumprod(np.full(len(words), _INVERSE, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power)])

    def of(first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        value = (sums[first + length] - sums[first]) * inverse[first]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(_BASE)
        return value ^ (value >> np.uint64(29))

    return of


def stretches(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Neighbouring suffixes of one prefix group: first suffix, how many, group, hash of their words."""
    n = len(words) - LENGTH + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    of = span_hashes(words)
    prefixes = of(np.arange(len(words) - PREFIX + 1), PREFIX)
    choices = np.lib.stride_tricks.sliding_window_view(prefixes, LENGTH - PREFIX + 1)
    least = np.concatenate([choices[i:i + 65_536].argmin(axis=1) for i in range(0, n, 65_536)]) + np.arange(n)
    first = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    count = np.diff(np.append(first, n))
    return first, count, prefixes[least[first]].view(np.int64), of(first, count + LENGTH - 1).view(np.int64)


def find_stretches(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "version", "first", "count", "prefix", "span"]
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = [stretches(split_words(text_bytes(text))) for text in part["text"]]
                rows = pa.array(np.repeat(np.arange(len(part)), [len(f[0]) for f in found]))
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
                yield pa.record_batch([part["doc_id"].take(rows), part["version"].take(rows), *columns], names)

    return texts.mapInArrow(
        run, "doc_id long, version long, first long, count long, prefix long, span long")


def fetch_suffixes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words of stretches, and one row for each suffix of the groups that are too large."""
    lists = wanted.groupBy("doc_id", "version").agg(F.collect_list(
        F.struct("first", "count", "prefix", "single", "large")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "version", "first", "single", "prefix", "words"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
        for batch in batches:
            for row in range(len(batch)):
                doc_id, version = batch["doc_id"][row].as_py(), batch["version"][row].as_py()
                words, rows = split_words(text_bytes(batch["text"][row])), []
                parts = batch["parts"][row].as_py()
                of = span_hashes(words) if any(p["large"] for p in parts) else None
                for p in parts:
                    first = p["first"]
                    if p["large"]:
                        starts = np.arange(first, first + p["count"])
                        rows += [(doc_id, version, s, p["single"], h, None) for s, h in
                                 zip(starts.tolist(), of(starts, LENGTH).view(np.int64).tolist())]
                    else:
                        span = b" ".join(words[first:first + p["count"] + LENGTH - 1])
                        rows.append((doc_id, version, first, p["single"], p["prefix"], span))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    joined = texts.join(lists, texts["doc_id"].eqNullSafe(lists["doc_id"]) & (texts["version"] == lists["version"]))
    return joined.select(texts["doc_id"], texts["version"], "text", "parts").mapInArrow(
        run, "doc_id long, version long, first long, single boolean, prefix long, words binary")


def deep_suffixes(group: list[tuple]) -> Iterator[tuple]:
    """The suffixes of one group whose first ``LENGTH`` words occur again in it.

    Sorted by these words, equal ones are neighbours.
    """
    leaves = []
    for owner, first, single, span in group:
        words = split_words(span)
        leaves += [(words[i:i + LENGTH], i, (*owner, first + i), single) for i in range(len(words) - LENGTH + 1)]
    leaves.sort(key=lambda leaf: leaf[0])
    under = {i for i, (a, b) in enumerate(pairwise(leaves)) if a[0] == b[0]}
    for i, (_words, _i, place, single) in enumerate(leaves):
        if single and (i in under or i - 1 in under):
            yield place


def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated suffixes from stretches in the order of their groups."""
    rows = (r for batch in batches for at in range(0, len(batch), 1000) for r in batch.slice(at, 1000).to_pylist())
    found = []

    def done() -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [])
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "version", "first"])

    for _prefix, group in groupby(rows, key=lambda r: r["prefix"]):
        found += deep_suffixes([((r["doc_id"], r["version"]), r["first"], r["single"], r["words"]) for r in group])
        if len(found) > 10_000:
            yield done()
            found = []
    yield done()


def repeated_suffixes(texts: DataFrame) -> DataFrame:
    """``doc_id, version, first, count``: stretches of suffixes whose first words occur elsewhere too."""
    place = ["doc_id", "version", "first", "count"]
    found = stored(find_stretches(texts), "stretches")
    groups = found.groupBy("prefix").agg(F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("differ"))
    shared = found.join(groups.filter("n > 1").drop("n"), "prefix")
    equal = shared.filter("not differ").select(*place)
    differing = stored(shared.filter("differ").drop("differ"), "stretches")
    kinds = differing.groupBy("prefix", "span").agg(
        F.count("*").alias("copies"), F.min(F.struct(*place)).alias("one"))
    copied = differing.join(kinds.filter("copies > 1").select("prefix", "span"), ["prefix", "span"], "left_semi")
    sizes = kinds.groupBy("prefix").agg((F.count("*") > GROUP_SIZE).alias("large"))
    wanted = kinds.join(sizes, "prefix").select("one.*", "prefix", (F.col("copies") == 1).alias("single"), "large")
    suffixes = stored(fetch_suffixes(texts, wanted), "suffixes")
    trees = (suffixes.filter("words is not null").repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(build_subtrees, "doc_id long, version long, first long"))
    nodes = suffixes.filter("words is null")
    deep = nodes.groupBy("prefix").agg(F.count("*").alias("n")).filter("n > 1")
    split = nodes.filter("single").join(deep, "prefix", "left_semi").select("doc_id", "version", "first")
    return equal.union(copied.select(*place)).union(trees.union(split).withColumn("count", F.lit(1).cast("long")))


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: the words of each document that no repeated passage covers.

    A word goes if any ``LENGTH`` words in a row around it also start anywhere else, in another document
    or the same one; all copies go. The words left are joined by one blank. One row per input row: a null
    text has no words, repeated rows are repeated passages.
    """
    ensure_workers_can_import(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    runs = repeated_suffixes(texts).groupBy("doc_id", "version").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("count").alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_words", "n_removed", "text"]
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, rows = batch.slice(at, 200), []
                for text, firsts, counts in zip(part["text"], part["firsts"], part["counts"]):
                    words = split_words(text_bytes(text))
                    edges = np.zeros(len(words) + 1, np.int64)
                    if firsts.is_valid:
                        first = firsts.values.to_numpy()
                        np.add.at(edges, first, 1)
                        np.add.at(edges, first + counts.values.to_numpy() + LENGTH - 1, -1)
                    left = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                    kept = words if len(left) == len(words) else [words[i] for i in left.tolist()]
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
                n, gone, kept = zip(*rows)
                yield pa.record_batch([part["doc_id"], pa.array(n, pa.int64()), pa.array(gone, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())], names)

    rows = texts.join(runs, texts["doc_id"].eqNullSafe(runs["doc_id"]) & (texts["version"] == runs["version"]), "left")
    return rows.select(texts["doc_id"], "text", "firsts", "counts").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string")


def drop_repeated_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without repeated passages, with the digest of what is left."""
    return drop_repeated_passages(read_documents(spark, tables)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
