"""Remove strings of bytes that occurred before, by the suffix order of prefix-free parsing.

All windows of ``length`` bytes that start earlier in the corpus (in the order of ``doc_id``, then of the
place in the text) are repeats when they start again. To compare only windows that can be equal:

1. Each window has an anchor: the least hash among its strings of ``ANCHOR`` bytes. Neighbours mostly share
   its place, so a stretch of windows takes one row, and the rows are dealt out by anchor.
2. An anchor with one row has no repeat. Of stretches that are equal throughout, the first stays.
3. Where stretches agree in part, such as at the edges of a shared passage, their bytes are fetched, and
   tasks put them in suffix order (``prefix_free``), where equal windows are neighbours.
4. Anchors with too many different stretches for a task are divided into their windows, one anchor each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich.llm.prefix_free import later_repeats, words_at
from streamenrich.llm.text import read_documents, stored
from streamenrich.session import ensure_workers_can_import

#: Bytes of the strings that windows are dealt out by; a multiple of eight.
ANCHOR = 24
#: Different stretches of an anchor that one task takes.
GROUP_SIZE = 20_000
#: Bytes that are hashed or put in order at a time, unless one text or anchor has more.
TOGETHER = 1 << 20

PLACE = ["doc_id", "version", "first"]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(text: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes at each place of a text."""
    n, words = len(text) - length + 1, words_at(text)
    found = np.zeros(max(0, n), np.uint64)
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        found = (found ^ words[at:at + n]) * _MIX
        found ^= found >> np.uint64(32)
    return found


def least_of(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each ``count`` neighbours."""
    width = 1
    while width < count:
        step = min(width, count - width)
        values, width = np.minimum(values[:-step], values[step:]), width + step
    return values


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch with about ``TOGETHER`` bytes of text, and their texts; nulls are empty."""
    sizes = np.cumsum(np.fromiter((len(x.as_buffer()) if x.is_valid else 0 for x in batch[column]), np.int64, len(batch)))
    cuts = np.flatnonzero(np.diff(sizes // TOGETHER, prepend=0)).tolist()
    for a, b in zip([0, *cuts], [*cuts, len(batch)]):
        if a < b:
            part = batch.slice(a, b - a)
            yield part, [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in part[column]]


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with one anchor: text, first window, number, anchor, hash of their bytes."""
    from xxhash import xxh3_64_intdigest

    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.flatnonzero(sizes >= length)
    text, sizes = b"".join([texts[i] for i in owner.tolist()]), sizes[owner]
    if not len(owner):
        return (np.zeros(0, np.int64),) * 5
    ends = np.cumsum(sizes)
    starts, after = ends - sizes, ends - length + 1
    # With its place in the low bits, the first of equal hashes is the least. So equal windows never lie in one
    # stretch, also where a text repeats itself at once.
    hashes, places = string_hashes(text, ANCHOR), np.uint64((1 << len(text).bit_length()) - 1)
    least = least_of(hashes & ~places | np.arange(len(hashes), dtype=np.uint64), length - ANCHOR + 1) & places
    cuts = np.unique(np.concatenate([starts, after, np.flatnonzero(least[1:] != least[:-1]) + 1]))
    which = np.searchsorted(starts, cuts, "right") - 1
    inside = np.flatnonzero(cuts < after[which])
    first, count = cuts[inside], cuts[inside + 1] - cuts[inside]
    view = memoryview(text)
    spans = np.fromiter((xxh3_64_intdigest(view[a:b]) for a, b in zip(
        first.tolist(), (first + count + length - 1).tolist())), np.uint64, len(first))
    which = which[inside]
    return owner[which], first - starts[which], count, hashes[least[first]].view(np.int64), spans.view(np.int64)


def text_order(part: pa.RecordBatch) -> np.ndarray:
    """The rank of each row by ``doc_id`` and ``version``; null ids come first."""
    ids, versions = part["doc_id"], part["version"].to_numpy()
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    keys = (versions, ids.fill_null(0).to_numpy(), known)
    order = np.lexsort(keys)
    new = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    ranks = np.empty(len(part), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(new)])
    return ranks


def repeated_here(ranks: np.ndarray, first: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which stretches occur earlier among the same ones."""
    places = ranks << 40 | first
    order = np.lexsort((places, spans))
    new = np.concatenate([[True], spans[order[1:]] != spans[order[:-1]]])
    earliest = places[order][np.maximum.accumulate(np.arange(len(order)) * new)]
    found = np.zeros(len(order), bool)
    found[order] = places[order] > earliest
    return found


def find_stretches(texts: DataFrame, length: int) -> DataFrame:
    """The stretches of all texts. ``known`` marks repeats of what the same task has seen: they have an
    anchor of their own, and neighbours are one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*PLACE, "count", "anchor", "span", "known"]
        for batch in batches:
            for part, found in text_slices(batch, "text"):
                row, first, count, anchor, span = stretches(found, length)
                if not len(row):
                    continue
                known = repeated_here(text_order(part)[row], first, span)
                joined = known & np.append(False, known[:-1] & (row[1:] == row[:-1]) & (first[1:] == first[:-1] + count[:-1]))
                heads = np.flatnonzero(~joined)
                count = np.add.reduceat(count, heads)
                row, first, known, span = row[heads], first[heads], known[heads], span[heads]
                anchor = np.where(known, span ^ (row << 40 | first), anchor[heads])
                rows = pa.array(row)
                yield pa.record_batch([part["doc_id"].take(rows), part["version"].take(rows), *map(
                    pa.array, (first, count, anchor, span, known))], names)

    return texts.mapInArrow(run, "doc_id long, version int, first long, count long, anchor long, span long, known boolean")


def judge_stretches(found: DataFrame) -> DataFrame:
    """Stretches that are repeats, and the first of each kind (``open``) where an anchor has several kinds."""
    dealt = found.repartition("anchor")
    earlier = F.rank().over(Window.partitionBy("anchor", "span").orderBy("doc_id", "version", "first")) > 1
    alike = Window.partitionBy("anchor")
    judged = dealt.withColumn("repeat", F.col("known") | earlier).withColumn(
        "open", ~F.col("repeat") & (F.min("span").over(alike) != F.max("span").over(alike)))
    return judged.filter("repeat or open").select(*PLACE, "count", "anchor", "open")


def same_text(a: DataFrame, b: DataFrame):
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])


def fetch_bytes(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of stretches; one row for each window, without bytes, where an anchor is ``large``."""
    lists = wanted.groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "count", "anchor", "large")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for part, found in text_slices(batch, "text"):
                rows = []
                for doc_id, version, text, parts in zip(
                        part["doc_id"].to_pylist(), part["version"].to_pylist(), found, part["parts"].to_pylist()):
                    for p in parts:
                        first, end = p["first"], p["first"] + p["count"]
                        if p["large"]:
                            rows += [(doc_id, version, i, xxh3_64_intdigest(text[i:i + length]) - (1 << 63), None)
                                     for i in range(first, end)]
                        else:
                            rows.append((doc_id, version, first, p["anchor"], text[first:end + length - 1]))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [*PLACE, "anchor", "bytes"])

    joined = texts.join(lists, same_text(texts, lists)).select(texts["doc_id"], texts["version"], "text", "parts")
    return joined.mapInArrow(run, "doc_id long, version int, first long, anchor long, bytes binary")


def order_stretches(length: int):
    """A step that finds repeated windows in stretches sorted by anchor."""

    def repeats(rows: list[dict]) -> pa.RecordBatch:
        # A document with several rows counts once.
        places = {(r["doc_id"] is not None, r["doc_id"], r["version"], r["first"]): r for r in rows}
        rows = [places[place] for place in sorted(places)]
        sizes = np.fromiter((len(r["bytes"]) for r in rows), np.int64, len(rows))
        starts = np.cumsum(sizes) - sizes
        found = later_repeats([r["bytes"] for r in rows], length)
        row = np.searchsorted(starts, found, "right") - 1
        heads = np.flatnonzero(np.diff(found, prepend=-2) + 2 * np.diff(row, prepend=-1) != 1)
        count, row = np.diff(np.append(heads, len(found))), row[heads]
        first = found[heads] - starts[row]
        columns = [pa.array([rows[i][name] for i in row.tolist()], kind)
                   for name, kind in (("doc_id", pa.int64()), ("version", pa.int32()), ("first", pa.int64()))]
        columns[2] = pa.array(columns[2].to_numpy() + first)
        return pa.record_batch([*columns, pa.array(count)], [*PLACE, "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for at in range(0, len(batch), 1_000) for r in batch.slice(at, 1_000).to_pylist())
        waiting, size = [], 0
        for _anchor, group in groupby(rows, key=lambda r: r["anchor"]):
            group = list(group)
            waiting += group
            size += sum(len(r["bytes"]) for r in group)
            if size >= TOGETHER:
                yield repeats(waiting)
                waiting, size = [], 0
        if waiting:
            yield repeats(waiting)

    return run


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, version, first, count``: runs of windows that start earlier in the corpus too."""
    judged = stored(judge_stretches(find_stretches(texts, length)), "stretches")
    several = judged.filter("open")
    sizes = several.groupBy("anchor").agg((F.count("*") > GROUP_SIZE).alias("large"))
    fetched = stored(fetch_bytes(texts, several.join(sizes, "anchor"), length), "stretch-bytes")
    ordered = (fetched.filter("bytes is not null").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(order_stretches(length), "doc_id long, version int, first long, count long"))
    windows = fetched.filter("bytes is null")
    place = F.struct(*PLACE)
    earliest = windows.groupBy("anchor").agg(F.min(place).alias("earliest"))
    divided = windows.join(earliest, "anchor").filter(place > F.col("earliest"))
    return judged.filter("not open").select(*PLACE, "count").union(ordered).union(
        divided.select(*PLACE, F.lit(1).cast("long")))


def keep_first_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text in UTF-8 without the bytes that a string of
    ``length`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same one. Strings may overlap
    and are judged on the input, not on what is left; ``kept`` may cut a character in two, so it is binary.
    There is one row per input row. A null text is empty, and a null id is smaller than any other. Rows with
    one id and different texts are different documents, in the order of a hash of the text; rows equal in
    both are one document and have equal results. Other columns play no part.
    """
    if length < ANCHOR:
        raise ValueError(f"repeated strings have at least {ANCHOR} bytes")
    ensure_workers_can_import(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text")
    runs = repeated_windows(texts, length).groupBy("doc_id", "version").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("count").alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                rows = []
                for text, firsts, counts in zip(texts, part["firsts"], part["counts"]):
                    if not firsts.is_valid:
                        rows.append((len(text), 0, 0, text))
                        continue
                    first, count = firsts.values.to_numpy(), counts.values.to_numpy()
                    order = np.argsort(first)
                    first, end = first[order], np.maximum.accumulate(first[order] + count[order] + length - 1)
                    heads = np.flatnonzero(np.append(True, first[1:] > end[:-1]))
                    starts, ends = first[heads], end[np.append(heads[1:], len(end)) - 1]
                    kept = b"".join([text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])])
                    rows.append((len(text), len(text) - len(kept), len(heads), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.record_batch([part["doc_id"], *columns], names)

    rows = texts.join(runs, same_text(texts, runs), "left").select(texts["doc_id"], "text", "firsts", "counts")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def keep_first_document_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred before, as a digest."""
    return keep_first_strings(read_documents(spark, tables)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
