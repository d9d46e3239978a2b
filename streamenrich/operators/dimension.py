"""Dimension tables from a change log of upserts and deletes.

A key's winning change is the one with the greatest ``changed_at``, ties to the greater
``change_id``; a change that reached the log late with an older ``changed_at`` does not win.
Reductions use ``max_by``, which Spark aggregates partially before the shuffle, so a key with many
changes costs no more than its share of the map-side work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamenrich.operators.common import distinct_by
from streamenrich.schemas import RESPONSE_FIELDS

DIMENSION_COLUMNS = ["value", *RESPONSE_FIELDS, "changed_at", "change_id"]


def latest_changes(changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each key's winning change, deletes included (as tombstones), among those not after ``as_of``."""
    if as_of is not None:
        changes = changes.filter(F.col("changed_at") <= F.lit(as_of))
    rest = [c for c in changes.columns if c != "value"]
    win = F.max_by(F.struct(*rest), F.struct("changed_at", "change_id"))
    return changes.groupBy("value").agg(win.alias("_w")).select("value", "_w.*")


def current_dimension(changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per key whose winning change is an upsert: its four fields, ``changed_at`` and
    ``change_id``. Nulls in the fields are kept."""
    return (latest_changes(changes, as_of).filter(F.col("op") == "upsert")
            .select(*DIMENSION_COLUMNS))


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into a table of winning changes (tombstones kept).

    The table holds, per key, the winning change seen so far, deletes included, so that a later
    batch with an older change cannot bring a deleted key back. Merging a batch twice, or in any
    order, gives the same table.
    """
    merged = changes if state is None else state.unionByName(changes)
    return latest_changes(merged)


def dimension_history(changes: DataFrame) -> DataFrame:
    """Validity intervals: one row per upsert with ``valid_from`` and ``valid_to`` (the key's next
    change, null for the last). A delete ends the interval before it."""
    once = distinct_by(changes, ["change_id"])
    w = Window.partitionBy("value").orderBy("changed_at", "change_id")
    return (once.withColumn("valid_to", F.lead("changed_at").over(w))
            .filter(F.col("op") == "upsert")
            .select("value", "change_id", F.col("changed_at").alias("valid_from"), "valid_to",
                    *RESPONSE_FIELDS))


def complete_rows(dim: DataFrame) -> DataFrame:
    """Rows whose four response fields are all present."""
    cond = F.lit(True)
    for c in RESPONSE_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return dim.filter(cond)


def write_keyed_table(dim: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Write a dimension clustered by key: ``buckets`` files, each holding a hash range of keys in
    key order. Returns the table read back."""
    (dim.repartition(buckets, "value").sortWithinPartitions("value")
     .write.mode("overwrite").parquet(folder))
    return dim.sparkSession.read.parquet(folder)
