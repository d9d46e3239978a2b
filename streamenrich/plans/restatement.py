"""Correct published enrichment after changes of the service's data reached the change log late.

A late change alters only what messages of its key get between its own time and the key's next change. The
change log tells these spans, with the data that was published in them and the data that is right, so only
messages in a span are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich import schemas
from streamenrich.operators import messages as msg
from streamenrich.operators.asof import as_of_join
from streamenrich.operators.common import broadcast_if_small, distinct_by, materialize
from streamenrich.operators.ordering import last_before, max_before
from streamenrich.plans.dimension_reports import changes, enrich_as_of
from streamenrich.plans.enrichment import ENRICHED_COLUMNS, valid_records
from streamenrich.session import new_run_dir

ID = schemas.RECORD_ID


def with_lateness(log: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Each change once, with ``late``: whether an earlier entry of the log, of any key, is of a later time."""
    once = distinct_by(log, ["change_id"])
    seen = max_before(once, [], "change_id", F.floor(F.col("change_id") / chunk_size), "changed_at", "_seen")
    return seen.withColumn("late", F.coalesce(F.col("_seen") > F.col("changed_at"), F.lit(False))).drop("_seen")


def usable_data() -> Column:
    """The response fields of an upsert that has all four, else null."""
    complete = F.col("op") == "upsert"
    for field in schemas.RESPONSE_FIELDS:
        complete = complete & F.col(field).isNotNull()
    return F.when(complete, F.struct(*schemas.RESPONSE_FIELDS))


def altered_spans(log: DataFrame) -> DataFrame:
    """``value, since, until, published, correct``: spans of a key's time in which late changes alter its data.

    ``until`` is the key's next change, null for the last; the data are null where messages get none.
    """
    found = materialize(with_lateness(log).select(
        "value", "changed_at", "change_id", "late", F.struct(usable_data().alias("data")).alias("version")))
    found = found.join(found.filter("late").select("value").distinct(), "value", "left_semi")
    order = ["changed_at", "change_id"]
    found = last_before(found, ["value"], order, F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)),
                        F.col("version"), "before", include=~F.col("late"))
    spans = found.withColumn("until", F.lead("changed_at").over(Window.partitionBy("value").orderBy(*order)))
    return spans.filter("late and (until is null or until > changed_at)").select(
        "value", F.col("changed_at").alias("since"), "until", F.col("before.data").alias("published"),
        F.col("version.data").alias("correct"), "change_id").filter(~F.col("published").eqNullSafe(F.col("correct")))


def corrections(messages: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows that ``messages`` (record id, timestamp, value) have to get, lose or change.

    ``action`` is ``insert``, ``delete`` or ``update``. Messages of keys without spans are dropped first.
    """
    concerned = messages.join(broadcast_if_small(spans.select("value").distinct()), "value", "left_semi")
    found = as_of_join(concerned, spans, key="value", row_time="timestamp", version_time="since", tiebreak="change_id",
                       how="inner").filter("until is null or timestamp < until")
    action = F.when(F.col("published").isNull(), "insert").when(F.col("correct").isNull(), "delete").otherwise("update")
    return found.select(*ID, "value", action.alias("action"), "correct.*")


def apply_corrections(published: DataFrame, found: DataFrame) -> DataFrame:
    """The published rows with the corrections applied by record. Applying them again changes nothing."""
    kept = published.join(found.select(*ID), ID, "left_anti")
    return kept.unionByName(msg.transform_messages(found.filter("action != 'delete'")).select(*published.columns))


def restate(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """Publish the enrichment as it was without the late changes, correct it, and return the corrections.

    ``folder`` gets ``published``, ``corrections`` and ``restated``.
    """
    log = changes(spark, tables)
    on_time = with_lateness(log).filter("not late").drop("late")
    enrich_as_of(spark, tables, on_time).select(*ENRICHED_COLUMNS).write.parquet(f"{folder}/published")
    messages = valid_records(spark, tables).select(*ID, "timestamp", "value")
    corrections(messages, materialize(altered_spans(log))).write.parquet(f"{folder}/corrections")
    found = spark.read.parquet(f"{folder}/corrections")
    apply_corrections(spark.read.parquet(f"{folder}/published"), found).write.parquet(f"{folder}/restated")
    return found


def restate_late_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What late changes of the service's data correct in the published table-backed enrichment."""
    return restate(spark, tables, new_run_dir(spark, "restated"))
