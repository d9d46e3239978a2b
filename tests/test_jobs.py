"""Jobs that write their outputs: the backfill and the restart of a stopped consumer group."""

import datetime as dt
from collections import Counter

import pytest

from streamenrich.plans import enrichment, run_jobs, state_jobs
from streamenrich.session import new_run_dir
from streamenrich.sources.run_table import RunTable, record_schema
from tests import plain
from tests.conftest import odd_tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_backfill_job_writes_every_output(spark):
    tables = odd_tables()
    out = new_run_dir(spark, "backfill-test")
    folders = enrichment.backfill_job(spark, tables, out)
    enriched = spark.read.parquet(folders["enriched"])
    assert rows(enriched.drop("payload")) == rows(enrichment.enrich_batch(spark, tables))
    assert rows(spark.read.parquet(folders["rejected"])) == rows(enrichment.rejected_lookups(spark, tables))
    assert rows(spark.read.parquet(folders["quarantine"])) == rows(enrichment.quarantine_messages(spark, tables))


def test_resume_job_commits_with_its_output(spark):
    tables = odd_tables()
    out = new_run_dir(spark, "resume-test")
    got = rows(run_jobs.resume_job(spark, tables, out))
    starts = {}
    for c in plain.read_rows(tables, "offset_commits"):
        if c["group_id"] == "enrich-main":
            p, at = (c["topic"], c["partition"]), (c["committed_at"], c["committed_offset"])
            starts[p] = max(starts.get(p, at), at)
    assert got == Counter({r: n for r, n in rows(enrichment.enrich_batch(spark, tables)).items()
                           if r[2] >= starts.get(r[:2], (None, 0))[1]})
    runs = RunTable(spark, out, record_schema())
    commits = {(r.topic, r.partition): r.committed_offset for r in runs.commits("g").collect()}
    ends = {}
    for r in plain.distinct_records(tables):
        p = (r["topic"], r["partition"])
        ends[p] = max(ends.get(p, -1), r["offset"] + 1)
    assert commits == {p: e for p, e in ends.items() if p in commits}
    assert commits
    assert rows(run_jobs.resume_job(spark, tables, out)) == got, "a second run repeats nothing"


def plain_run_dates(tables):
    """The date of the run that processes each record, by the job's rule."""
    records = plain.distinct_records(tables)
    days = sorted(r["timestamp"].date() for r in records)
    found, day = {}, days[0]
    while day <= days[-1]:
        ends = {}
        for r in records:
            if r["timestamp"].date() <= day:
                ends[r["topic"], r["partition"]] = max(ends.get((r["topic"], r["partition"]), -1), r["offset"])
        for r in records:
            if r["offset"] <= ends.get((r["topic"], r["partition"]), -1):
                found.setdefault((r["topic"], r["partition"], r["offset"]), day)
        day += dt.timedelta(days=1)
    return found


def test_daily_runs_survive_a_break_between_output_and_commit(spark, monkeypatch):
    tables, out = odd_tables(), new_run_dir(spark, "daily-test")
    finish, finished = RunTable.finish, []

    def break_off(self, run, data, ends):
        if len(finished) == 2:
            raise RuntimeError("broken off")
        finished.append(run)
        finish(self, run, data, ends)

    monkeypatch.setattr(RunTable, "finish", break_off)
    with pytest.raises(RuntimeError, match="broken off"):
        run_jobs.daily_runs(spark, tables, out)
    monkeypatch.undo()
    days = plain_run_dates(tables)
    want = Counter({(*r, days[r[:3]]): n for r, n in rows(enrichment.enrich_batch(spark, tables)).items()})
    assert rows(run_jobs.daily_runs(spark, tables, out)) == want
    assert rows(run_jobs.daily_runs(spark, tables, out)) == want, "finished runs add nothing"
    assert len({r[-1] for r in want}) > 3


def test_replayed_records_are_valid_once_corrected(spark):
    tables = odd_tables()
    merged = state_jobs.dead_letter_replay(spark, tables).persist()
    latest = {}
    for r in plain.read_rows(tables, "record_corrections"):
        record, order = (r["topic"], r["partition"], r["offset"]), (r["corrected_at"], r["correction_id"])
        if record not in latest or order > latest[record][0]:
            latest[record] = order, r["value"]
    invalid = {(r["topic"], r["partition"], r["offset"]) for r in plain.distinct_records(tables)
               if plain.decode_payload(r["value"])[1]}
    want = {k: plain.decode_payload(v)[0] for k, (_, v) in latest.items() if k in invalid}
    got = {tuple(r)[:3]: r.value for r in merged.filter("replayed").collect()}
    assert got and all(want[k] == v for k, v in got.items())
    assert merged.count() == merged.select("topic", "partition", "offset").distinct().count()


def test_calls_in_flight_against_a_sweep(spark):
    from streamenrich.plans import enrichment, lookup_reports

    calls = enrichment.lookup_calls(spark, odd_tables()).selectExpr(
        "unix_micros(timestamp) as t", "coalesce(answer_delay_ms, 0) as d").collect()
    hour, steps, n, peak = 3_600_000_000, [], 0, {c.t // 3_600_000_000: 0 for c in calls}
    for c in calls:
        if c.d > 0:
            steps += [(c.t, 1), (c.t + min(c.d, 2000) * 1000, -1)]
    steps = sorted(steps + [(h * hour, 0) for h in peak])
    for i, (t, step) in enumerate(steps):
        n += step
        if (i + 1 == len(steps) or steps[i + 1][0] > t) and t // hour in peak:
            peak[t // hour] = max(peak[t // hour], n)
    got = lookup_reports.calls_in_flight(spark, odd_tables()).selectExpr(
        "unix_micros(hour_start) div 3600000000 as h", "peak_in_flight as n").collect()
    assert {r.h: r.n for r in got} == peak
