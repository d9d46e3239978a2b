"""Runs: stretches of a text in which words repeat with a period, such as looping output.

A text is read once, word by word. Where a word and those before it were seen ``lag`` words earlier, the
diagonal ``lag`` is active, and it grows as long as the words agree. One that ends with at least ``lag``
words, so that the repeated part stands there twice, is a run and is emitted at once. Few diagonals are ever
active: they start where ``CONTEXT`` words repeat, which every run has, and not where a shorter lag
already explains all the words that a longer one could compare.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm.text import read_documents
from streamenrich.session import ensure_workers_can_import

#: Words of the shortest run.
LENGTH = 12
#: Words in a row that the second half of any run repeats.
CONTEXT = LENGTH // 2

_MIX = 0x9E3779B97F4A7C15
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def seen_before(words: np.ndarray) -> tuple[list[int], list[int]]:
    """Where ``CONTEXT`` words end that occur more than once in the text, and a number for each such context."""
    if len(words) < LENGTH:
        return [], []
    contexts = np.zeros(len(words) - CONTEXT + 1, np.uint64)
    for i in range(CONTEXT):
        contexts = (contexts + words[i:i + len(contexts)] + np.uint64(1)) * np.uint64(_MIX)
        contexts ^= contexts >> np.uint64(31)
    order = np.argsort(contexts, kind="stable")
    new = np.append(True, contexts[order[1:]] != contexts[order[:-1]])
    places = np.sort(order[~(new & np.append(new[1:], True))])
    return (places + CONTEXT - 1).tolist(), contexts[places].tolist()


def shared_before(words: np.ndarray, at: int, lag: int) -> int:
    """How many words up to ``at`` agree in a row with those ``lag`` earlier."""
    found, step = 0, 16
    while True:
        size = min(step, at - lag + 1 - found)
        if size <= 0:
            return found
        end = at + 1 - found
        other = np.flatnonzero(words[end - size:end] != words[end - size - lag:end - lag])
        if len(other):
            return found + size - 1 - int(other[-1])
        found, step = found + size, 4 * step


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``LENGTH`` words, by start and period.

    The period is the smallest one, it fits in the run twice or more, and no neighbouring word extends the run.
    """
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    ends, contexts = seen_before(ids)
    earlier, active, runs, last = defaultdict(list), {}, {}, -1

    def finish(lag: int, first: int, end: int) -> None:
        """Emit the diagonal that agreed from ``first`` until before ``end``. A lag that is a multiple of the
        period ends with the same run, and the smaller one stays."""
        length = end - first + lag
        if end - first >= lag and length >= LENGTH:
            runs[first - lag, length] = min(lag, runs.get((first - lag, length), lag))

    for at, context in zip(ends, contexts):
        if at != last + 1:
            for lag, first in active.items():
                finish(lag, first, last + 1)
            active = {}
        places, going, explained = earlier[context], {}, 0
        i = len(places)
        while i:
            i -= 1
            lag = at - places[i]
            first = active.get(lag)
            if first is None:
                first = at + 1 - shared_before(ids, at, lag)
            going[lag] = first
            if at + 1 - first > max(explained, lag):
                # Words up to here repeat with this lag, so a longer one inside them tells nothing new.
                explained = at + 1 - first
                i = bisect_left(places, at - explained, 0, i)
        for lag, first in active.items():
            if lag not in going and ids[at] != ids[at - lag]:
                finish(lag, first, at)
        places.append(at)
        active, last = going, at
    for lag, first in active.items():
        finish(lag, first, last + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run repeats: of each run, the first period stays unless another run drops it."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, text``: the periodic runs of each text, and its words without their repeats.

    ``runs`` is an array of ``start, length, period`` in words, ordered by start and period. Words are cut at
    ASCII white space and joined by one blank. There is one row per input row; a null text has no words. Each text
    is read by itself, so repeated rows and other columns play no part.
    """
    ensure_workers_can_import(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, counts, found, left = batch.slice(at, 200), [], [], []
                for text in part["text"]:
                    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    runs = find_runs(words)
                    counts.append(len(words))
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    left.append(b" ".join(without_repeats(words, runs) if runs else words))
                yield pa.record_batch([part["doc_id"], pa.array(counts, pa.int64()), pa.array(found, _RUNS),
                                       pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def describe_runs(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length, the longest is the one that starts first, then the one with the smallest period.
    """
    found = collapse_runs(documents)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    length = -F.col("longest.less")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def describe_document_runs(spark: SparkSession, tables: str) -> DataFrame:
    """The periodic runs of all documents."""
    return describe_runs(read_documents(spark, tables))
