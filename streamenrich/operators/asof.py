"""As-of join: attach to each row the version of its key that was current at the row's time.

Spark has no as-of join. Few versions are sent to all tasks, each with the time for which it holds. Beyond a
checked size, versions and rows are put in one order of key and time, and the last version seen is carried
forward to the rows. These are dealt to as many tasks as their number asks for. Every version takes part once, however long it stays current and however many others its
key has that day. The order of a busy key is cut into time chunks, so it is spread over tasks. Each of its chunks
that has rows starts with the version carried into it; to find these chunks takes the keys and times of the
rows alone. Other keys stay whole, so nothing has to be carried.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamenrich.operators.common import busy_keys, stored, tasks_for

#: A versioned table is sent to all tasks up to this size, with at most so many versions of a key.
BROADCAST_BYTES, BROADCAST_VERSIONS = 32 << 20, 1_000

#: A key with more rows and versions than this is cut into time chunks.
BUSY_KEY = 50_000

#: Parts that a stream's rows of one key are dealt to when the versions are not sent to all tasks.
STREAM_PARTS = 8


class AsOfIndex:
    """A versioned table, ready to be joined to row sets such as the micro-batches of a stream."""

    def __init__(self, versions: DataFrame, key: str, version_time: str, tiebreak: str,
                 chunk_seconds: int = 3_600, prefix: str = ""):
        self.key, self.chunk_seconds = key, chunk_seconds
        fields = [F.col(c).alias(prefix + c) for c in versions.columns if c != key]
        self.events = versions.select(
            F.col(key).alias("_k"), F.col(version_time).alias("_t"), F.lit(0).alias("_turn"),
            F.col(tiebreak).cast("long").alias("_tie"), F.struct(*fields).alias("_version"))

    @cached_property
    def is_small(self) -> bool:
        """Whether the versions may be sent to all tasks, which then compare a row with those of its key."""
        keys = self.events.groupBy("_k").agg(
            F.count("*").alias("versions"), F.sum(F.octet_length(F.to_json("_version")) + 64).alias("bytes"))
        size, most = keys.agg(F.sum("bytes"), F.max("versions")).first()
        return (size or 0) <= BROADCAST_BYTES and (most or 0) <= BROADCAST_VERSIONS

    def join(self, rows: DataFrame, row_time: str, how: str = "left") -> DataFrame:
        """``rows`` with the columns of their current version, null where there is none; ``how="inner"``
        drops those. At the same time, versions come before rows."""
        if rows.isStreaming or self.is_small:
            return self._join_held(rows, row_time, how)
        rows = stored(rows)  # read for the number of rows, for the busy keys, for their chunks and for the rows
        tasks = tasks_for(rows.count(), rows.sparkSession)
        times = rows.select(F.col(self.key).alias("_k"), F.col(row_time).alias("_t"))
        busy = busy_keys(times.select("_k").union(self.events.select("_k")), BUSY_KEY)
        chunk = F.floor(F.unix_micros("_t") / F.lit(self.chunk_seconds * 1_000_000))
        if not busy:
            chunk = F.lit(0).cast("long")
        else:
            chunk = F.when(F.col("_k").isin(busy), chunk).otherwise(0)
        events = self.events.withColumn("_chunk", chunk).unionByName(
            rows.select(F.col(self.key).alias("_k"), F.col(row_time).alias("_t"), F.lit(1).alias("_turn"),
                        F.struct("*").alias("_row")).withColumn("_chunk", chunk), allowMissingColumns=True)
        if busy:
            cut = times.filter(F.col("_k").isin(busy)).select("_k", chunk.alias("_chunk")).distinct()
            events = events.unionByName(self._carried(cut, busy), allowMissingColumns=True)
        order = Window.partitionBy("_k", "_chunk").orderBy("_t", "_turn", "_tie")
        found = events.repartition(tasks, "_k", "_chunk").withColumn("_found", F.last("_version", ignorenulls=True).over(order)).filter("_turn = 1")
        if how == "inner":
            found = found.filter("_found is not null")
        return found.select("_row.*", "_found.*")

    def _carried(self, chunks: DataFrame, busy: list) -> DataFrame:
        """The version that each ``busy`` key brings into each of its ``chunks``, as the first event there."""
        starts = chunks.select("_k", F.timestamp_micros(F.col("_chunk") * self.chunk_seconds * 1_000_000).alias("_t"),
                               F.lit(-1).alias("_turn"), "_chunk")
        order = Window.partitionBy("_k").orderBy("_t", "_turn", "_tie")
        found = self.events.filter(F.col("_k").isin(busy)).unionByName(starts, allowMissingColumns=True).withColumn(
            "_version", F.last("_version", ignorenulls=True).over(order))
        return found.filter("_turn = -1 and _version is not null")

    def _join_held(self, rows: DataFrame, row_time: str, how: str) -> DataFrame:
        """For few versions, and for a stream, which cannot be put in one order with a table: each version
        holds until the next one of its key, and a row is joined to the one that holds at its time.

        Many versions are copied to each part of their key, so that no task gets all rows of a hot one."""
        order = Window.partitionBy("_k").orderBy("_t", "_tie")
        held = self.events.withColumn("_until", F.lead("_t").over(order)).filter(
            "_until is null or _until > _t").select("_k", "_t", "_until", "_version")
        same = rows[self.key] == held["_k"]
        if self.is_small:
            held = F.broadcast(held)
        else:
            held = held.withColumn("_part", F.explode(F.array(*[F.lit(i) for i in range(STREAM_PARTS)])))
            same &= F.pmod(F.xxhash64(rows[row_time]), F.lit(STREAM_PARTS)).cast("int") == held["_part"]
        holds = (held["_t"] <= rows[row_time]) & (held["_until"].isNull() | (rows[row_time] < held["_until"]))
        joined = rows.join(held, same & holds, how)
        return joined.select(*[rows[c] for c in rows.columns], "_version.*")


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, row_time: str, version_time: str,
               tiebreak: str, chunk_seconds: int = 3_600, how: str = "left",
               prefix: str = "") -> DataFrame:
    """Join each row to the version of the same key with the greatest ``version_time`` not after
    ``row_time`` (ties to the greater ``tiebreak``, a number). Version columns other than the key get
    ``prefix``. With ``how="left"`` rows without such a version keep nulls.
    """
    index = AsOfIndex(versions, key, version_time, tiebreak, chunk_seconds, prefix)
    return index.join(rows, row_time, how)
