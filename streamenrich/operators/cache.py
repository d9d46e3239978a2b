"""A response cache in front of the service: only messages that it cannot serve make a call.

A key's cache holds the answer and time ``c`` of its last call that ended ok. A message earlier than
``c + ttl`` is served from the cache; any other calls the service, and only an ok answer renews the cache.
Whether a message calls depends on the answers before it, so a key's messages are taken in order. After
``ttl`` without a message, though, its cache is surely stale. Busy keys are cut at such pauses into stretches,
which tasks process apart from each other, so a busy key is spread over tasks as long as it ever pauses.
One that never does is read by one task, as a stream of Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamenrich.functions.payloads import is_response, service_url
from streamenrich.operators.common import busy_keys
from streamenrich.operators.service import CALL_FIELDS, _ordered_calls
from streamenrich.session import ensure_workers_can_import


def with_stretches(messages: DataFrame, ttl_seconds: float, whole: int = 0) -> DataFrame:
    """Add ``stretch``, which changes within a key only where no message came for ``ttl_seconds``.

    The time is cut into slots as long as the cache lasts; a stretch is a run of slots with messages. To
    number them takes one row per key and slot, however many messages these hold. Keys with at most ``whole``
    messages are not cut, and their messages stay where they are. ``messages`` are read several times.
    """
    if whole:
        busy = F.coalesce(F.col("value").isin(busy_keys(messages.select("value"), whole)), F.lit(False))
        return messages.filter(~busy).withColumn("stretch", F.lit(0).cast("long")).unionByName(
            with_stretches(messages.filter(busy), ttl_seconds))
    slot = F.floor(F.unix_micros("timestamp") / F.lit(int(ttl_seconds * 1_000_000)))
    slots = messages.select("value", slot.alias("_slot")).distinct()
    turn = F.row_number().over(Window.partitionBy("value").orderBy("_slot"))
    return messages.withColumn("_slot", slot).join(
        slots.withColumn("stretch", F.col("_slot") - turn), ["value", "_slot"]).drop("_slot")


def serve_batch(groups, times, ttl_us: int, ask: Callable[[list[int]], list[tuple]]):
    """Answer the rows of one batch, calling for those that no cached answer serves.

    ``groups`` lists ``(first row, end, cached)`` for each stretch, where ``cached`` is the time and answer
    held before its first row, or None. ``ask`` calls the service for some rows, at most one of each
    stretch at a time, and returns ``(status, body, timed_out)`` for each. Returns every row's answer,
    which rows called, and what the last stretch holds at the end.
    """
    answers, called, held_last = [None] * len(times), np.zeros(len(times), bool), None
    while groups:
        due = []
        for at, end, held in groups:
            if held is not None:
                served = at + int(np.searchsorted(times[at:end], held[0] + ttl_us, "left"))
                answers[at:served] = [held[1]] * (served - at)
                at = served
            if at < end:
                due.append((at, end))
            elif end == len(times):
                held_last = held
        groups = []
        for (at, end), answer in zip(due, ask([at for at, _ in due]) if due else []):
            answers[at], called[at] = answer, True
            status, body, timed_out = answer
            ok = not timed_out and status is not None and 200 <= status <= 299 and is_response(body)
            groups.append((at + 1, end, (int(times[at]), answer) if ok else None))
    return answers, called, held_last


def call_with_cache(messages: DataFrame, base_url: str, transport, ttl_seconds: float = 60.0,
                    timeout: float = 2.0, capacity: int = 100, row_columns: list[str] | None = None,
                    partitions: int | None = None, unused: list[str] | None = None) -> DataFrame:
    """Call the service for the messages that the cache does not serve.

    Adds ``url``, ``status``, ``body`` and ``timed_out`` (of the cached answer where one serves the
    message), ``from_cache`` and ``called``. ``messages`` needs value, timestamp, partition, offset and the
    ``stretch`` of ``with_stretches``. Calls for different stretches run side by side, at most ``capacity``
    in a task. The messages are dealt to ``partitions`` tasks. Columns that only the calls need (``unused``
    after them) are not in the result.

    Rows with a ``held_status`` bring an answer that an earlier run cached at their timestamp. They make no
    call and are left out of the result.
    """
    ensure_workers_can_import(messages.sparkSession)
    rows = messages
    if "held_status" not in rows.columns:
        rows = rows.withColumns({"held_status": F.lit(None).cast("int"), "held_body": F.lit(None).cast("string")})
    dealt = [partitions] if partitions else []
    ordered = rows.repartition(*dealt, "value", "stretch").sortWithinPartitions(
        "value", "stretch", "timestamp", "partition", "offset").withColumn("url", service_url(base_url, F.col("value")))
    added = [*CALL_FIELDS[1:], T.StructField("called", T.BooleanType())]
    ttl_us, passed = int(ttl_seconds * 1_000_000), list(row_columns or [])
    kept = [f for f in ordered.schema.fields if f.name not in {"held_body", "stretch", *(unused or [])}]
    names = [f.name for f in kept]

    def run(batches):
        import pyarrow as pa

        at_once = hasattr(transport, "columns")
        pool = None if at_once else ThreadPoolExecutor(max_workers=capacity)
        last, held = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys, parts = batch["value"].to_numpy(), batch["stretch"].to_numpy()
            urls = None if at_once else batch["url"].to_pylist()
            known = {} if batch["held_status"].null_count == len(batch) else {
                i: (s, b, False) for i, (s, b) in enumerate(zip(
                    batch["held_status"].to_pylist(), batch["held_body"].to_pylist())) if s is not None}
            fields = {c: batch[c].to_pylist() for c in passed}

            def row(i: int) -> dict | None:
                return {c: values[i] for c, values in fields.items()} if fields else None

            def ask(places: list[int]) -> list[tuple]:
                found = {i: known[i] for i in places if i in known}
                new = [i for i in places if i not in found]
                if at_once:
                    asked = [transport.answer(row(i), timeout) for i in new]
                else:
                    asked = zip(*_ordered_calls([urls[i] for i in new], [row(i) for i in new],
                                                transport, timeout, capacity, pool))
                found.update(zip(new, asked))
                return [found[i] for i in places]

            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])]).tolist()
            groups = [(a, b, None) for a, b in zip(starts, [*starts[1:], len(batch)])]
            if (keys[0], parts[0]) == last:
                groups[0] = (*groups[0][:2], held)
            answers, called, held = serve_batch(
                groups, batch["timestamp"].cast(pa.int64()).to_numpy(), ttl_us, ask)
            last = keys[-1], parts[-1]
            columns = [pa.array(c, t) for c, t in zip(zip(*answers), (pa.int32(), pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], *columns, pa.array(called)],
                                             names=[*names, *[f.name for f in added]])
        if pool is not None:
            pool.shutdown(wait=False, cancel_futures=True)

    out = ordered.mapInArrow(run, T.StructType([*kept, *added]))
    return out.filter("held_status is null").withColumn("from_cache", ~F.col("called")).drop("held_status")


def held_answers(calls: DataFrame, held: DataFrame | None, ttl_seconds: float) -> DataFrame:
    """What the cache holds after ``calls``, one row per key, to go before the messages of the next run.

    ``held`` is what it held before them. Answers too old for any message after the latest are left out.
    """
    fresh = calls.filter("called and outcome = 'ok'").select(
        "value", "timestamp", F.col("status").alias("held_status"), F.col("body").alias("held_body"))
    both = fresh if held is None else fresh.unionByName(held)
    latest = both.groupBy("value").agg(
        F.max_by(F.struct("timestamp", "held_status", "held_body"), "timestamp").alias("_h")).select("value", "_h.*")
    now = calls.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    return latest if now is None else latest.filter(
        F.unix_micros("timestamp") + int(ttl_seconds * 1_000_000) > now)
