"""Jobs that run again and again and read only what is new: each run starts from committed offsets.

Output and offsets go to a ``RunTable``, where they count from the same moment. A run that is broken off
has done nothing, whatever it had written, and its records are in the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.operators import offsets as off
from streamenrich.operators.common import materialize
from streamenrich.operators.responses import decode_responses
from streamenrich.plans.enrichment import lookup_calls, recorded_service, valid_records
from streamenrich.session import new_run_dir
from streamenrich.sources.run_table import RunTable, record_schema
from streamenrich.sources.tables import read_table
from streamenrich.sources.topic import read_stored_topic

#: The consumer group of the daily job.
DAILY_GROUP = "enrich-daily"


def enrich_new_records(spark: SparkSession, tables: str, output: RunTable, run: str, starts: DataFrame,
                       until: dt.datetime | None = None, service=None, **columns) -> None:
    """One run: enrich the records from ``starts`` on, then commit their rows and the new end offsets.

    With ``until``, the run ends in each partition at the last record older than that; records before it
    belong to the run whatever their own time is. ``columns`` are constants added to the rows. Invalid records
    and failed lookups give no row, but count as read.
    """
    topic = read_stored_topic(spark, tables, distinct=False)
    reached = topic if until is None else topic.filter(F.col("timestamp") < F.lit(until))
    ranges = materialize(off.new_ranges(reached, starts))
    messages = valid_records(spark, tables, keep=["timestamp"], records=off.records_between(topic, ranges))
    rows = decode_responses(lookup_calls(spark, tables, messages=messages, service=service))
    data = output.write_rows(rows.withColumns({name: F.lit(value) for name, value in columns.items()}))
    output.finish(run, data, ranges)


def resume_job(spark: SparkSession, tables: str, output: str, group_id: str = "enrich-main") -> DataFrame:
    """Resume a stopped consumer group and return all rows that it has added to ``output`` so far.

    The group starts from its latest commit, be it in the table ``offset_commits`` or one of its own.
    """
    runs = RunTable(spark, output, record_schema())
    commits = read_table(spark, tables, "offset_commits").unionByName(runs.commits(group_id))
    enrich_new_records(spark, tables, runs, uuid.uuid4().hex, off.start_offsets(commits, group_id))
    return runs.read()


def resume_enrichment(spark: SparkSession, tables: str, group_id: str = "enrich-main") -> DataFrame:
    """Enrich only the records at or after the group's last committed offset per partition, then commit."""
    return resume_job(spark, tables, new_run_dir(spark, "resumed"), group_id)


def enrich_day(spark: SparkSession, tables: str, output: RunTable, day: dt.date, service=None) -> None:
    """The daily job's run for one UTC date. A date that is done is not run again."""
    if output.has(day.isoformat()):
        return
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    starts = materialize(off.start_offsets(output.commits(DAILY_GROUP), DAILY_GROUP))
    enrich_new_records(spark, tables, output, day.isoformat(), starts, end, service, run_date=day)


def daily_runs(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """Run the daily job for every date of the topic that it has not done, in order, and return its output."""
    output = RunTable(spark, folder, record_schema("run_date date"))
    first, last = read_stored_topic(spark, tables, distinct=False).agg(
        F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
    service = recorded_service(spark, tables)
    for i in range((last - first).days + 1 if first else 0):
        enrich_day(spark, tables, output, first + dt.timedelta(days=i), service)
    return output.read()


def daily_incremental_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """A job scheduled once a day: each run enriches what the topic got since the run before."""
    return daily_runs(spark, tables, new_run_dir(spark, "daily"))
