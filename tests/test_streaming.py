"""Streaming jobs end where their table forms do, across micro-batches and restarts."""

from collections import Counter

import pytest

from streamenrich.operators.reconcile import reconcile
from streamenrich.plans import dimension_reports, enrichment, state_jobs, stream_jobs
from streamenrich.session import new_run_dir
from streamenrich.sources.topic import read_stored_topic
from streamenrich.streaming import jobs, retries
from streamenrich.streaming.seen import seen_offsets
from tests import plain
from tests.conftest import odd_tables


@pytest.fixture(scope="module")
def tables():
    return odd_tables()


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_enrich_stream_equals_batch(spark, tables):
    assert rows(stream_jobs.enrich_stream(spark, tables)) == rows(enrichment.enrich_batch(spark, tables))


@pytest.mark.parametrize("stage", [
    lambda df, folder: stream_jobs._staged_halves(df, folder, "offset"), stream_jobs._staged_time_halves])
def test_replay_spreads_with_the_scan(spark, stage):
    """A half has a file for each task of the scan, and is still one micro-batch."""
    run = new_run_dir(spark, "spread-test")
    topic = spark.range(0, 12_000, 1, 12).selectExpr("id % 1000 as offset", "timestamp_seconds(id % 1000) as timestamp")
    for i, write in enumerate(stage(topic, f"{run}/source")):
        write()
        assert len(spark.read.parquet(f"{run}/source/half={i}").inputFiles()) == 12
        q = stream_jobs._file_stream(spark, f"{run}/source", topic.schema).writeStream.format("noop").option(
            "checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start()
        q.awaitTermination()
        assert [p.numInputRows for p in q.recentProgress if p.numInputRows] == [6_000]


def test_latest_state_equals_table(spark, tables):
    want = rows(state_jobs.latest_response(spark, tables))
    assert rows(stream_jobs.latest_response_stream(spark, tables)) == want
    run = new_run_dir(spark, "state-log-test")
    read_stored_topic(spark, tables, distinct=False).repartition(2).write.parquet(f"{run}/source")
    q = jobs.latest_response_stream(stream_jobs._file_stream(spark, f"{run}/source"), tables,
                                    f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    assert rows(jobs.read_state_log(spark, f"{run}/out")) == want


def test_stream_from_table_equals_batch(spark, tables):
    assert rows(stream_jobs.enrich_stream_from_table(spark, tables)) == rows(
        dimension_reports.enrich_from_table(spark, tables))


def test_dimension_stream_equals_current(spark, tables):
    assert rows(stream_jobs.dimension_stream(spark, tables)) == rows(
        dimension_reports.dimension_current(spark, tables))


def test_monitors_equal_plain_counts(spark, tables):
    want = Counter()
    for c in plain.calls(tables):
        want[(c["timestamp"].replace(second=0, microsecond=0), c["outcome"])] += 1
    got = {(r.window_start, r.outcome): r.calls
           for r in stream_jobs.outcome_counts_per_minute(spark, tables).collect()}
    assert got == dict(want)
    recs, bad = Counter(), Counter()
    for r in plain.distinct_records(tables):
        m = r["timestamp"].replace(second=0, microsecond=0)
        recs[m] += 1
        bad[m] += plain.decode_payload(r["value"])[1] is not None
    got = {r.window_start: (r.records, r.invalid)
           for r in stream_jobs.records_per_minute(spark, tables).collect()}
    assert got == {m: (recs[m], bad[m]) for m in recs}


def test_latest_response_keeps_no_state_per_record(spark, tables):
    """Copies in a later micro-batch change nothing, without an entry for each record in the state store."""
    run = new_run_dir(spark, "state-test")
    want = rows(state_jobs.latest_response(spark, tables))
    for part in range(2):
        read_stored_topic(spark, tables, distinct=False).write.parquet(f"{run}/source/part={part}")
        q = jobs.latest_response_stream(stream_jobs._file_stream(spark, f"{run}/source"), tables,
                                        f"{run}/out", f"{run}/checkpoint")
        q.awaitTermination()
        assert q.exception() is None
        assert {op["operatorName"] for p in q.recentProgress for op in p["stateOperators"]} == {"stateStoreSave"}
        assert rows(jobs.read_state_log(spark, f"{run}/out")) == want


def test_rerun_on_the_same_checkpoint_adds_nothing(spark, tables):
    run = new_run_dir(spark, "rerun-test")
    read_stored_topic(spark, tables, distinct=False).repartition(3).write.parquet(f"{run}/source")
    for _ in range(2):
        stream = stream_jobs._file_stream(spark, f"{run}/source")
        q = jobs.enrich_stream(stream, tables, f"{run}/out", f"{run}/checkpoint")
        q.awaitTermination()
        assert q.exception() is None
    got = jobs.read_output(spark, f"{run}/out", "enriched").drop("payload")
    assert rows(got) == rows(enrichment.enrich_batch(spark, tables))
    quarantined = jobs.read_output(spark, f"{run}/out", "quarantine")
    assert rows(quarantined) == rows(enrichment.quarantine_messages(spark, tables))
    assert rows(jobs.read_latest_state(spark, f"{run}/out")) == rows(state_jobs.latest_response(spark, tables))
    rejected = jobs.read_output(spark, f"{run}/out", "rejected")
    assert rows(rejected) == rows(enrichment.rejected_lookups(spark, tables).drop("trace_id"))


def test_cache_as_streaming_state_equals_batch(spark, tables):
    assert rows(stream_jobs.enrich_cached_stream(spark, tables)) == rows(
        state_jobs.enrich_cached(spark, tables))


def test_each_partition_is_published_in_order(spark, tables):
    want = Counter((r.topic, r.partition) for r in enrichment.enrich_batch(spark, tables).collect())
    got = stream_jobs.per_partition_order_check(spark, tables).collect()
    assert {(r.topic, r.partition): r.enriched for r in got} == dict(want)
    assert all(r.out_of_order == 0 and r.micro_batches >= 1 for r in got)


def test_order_check_counts_rows_after_a_greater_offset(spark):
    published = spark.createDataFrame(
        [(0, "t", 0, 5, 1), (0, "t", 0, 3, 2), (0, "t", 0, 4, 1 << 21), (0, "t", 0, 6, 1 << 22), (1, "t", 0, 1, 1)],
        "batch int, topic string, partition int, offset long, place long")
    assert [tuple(r) for r in stream_jobs.check_published_order(published).collect()] == [("t", 0, 2, 5, 2)]


def test_copies_in_different_batches_and_merged_state(spark, tables):
    """Every record comes twice, in micro-batches of their own."""
    run = new_run_dir(spark, "copies-test")
    topic = read_stored_topic(spark, tables, distinct=False)
    for part in ("first", "again"):
        topic.coalesce(1).write.parquet(f"{run}/source/{part}")
        jobs.enrich_stream(stream_jobs._file_stream(spark, f"{run}/source"), tables, f"{run}/out",
                           f"{run}/checkpoint").awaitTermination()
    assert rows(jobs.read_output(spark, f"{run}/out", "enriched").drop("payload")) == rows(
        enrichment.enrich_batch(spark, tables))
    assert rows(jobs.read_latest_state(spark, f"{run}/out")) == rows(state_jobs.latest_response(spark, tables))
    records = plain.distinct_records(tables)
    blocks = {(r["topic"], r["partition"], r["offset"] // 64) for r in records}
    seen = seen_offsets(spark, f"{run}/out/seen").read().collect()
    assert len(seen) == len(blocks), "one row for up to 64 records"
    assert sum((r.bits & (2 ** 64 - 1)).bit_count() for r in seen) == len(records)


def test_every_record_ends_in_one_output(spark, tables):
    want = Counter((r["topic"], r["partition"]) for r in plain.distinct_records(tables))
    ends = Counter((c["topic"], c["partition"], c["outcome"] == "ok") for c in plain.calls(tables))
    for r in stream_jobs.reconcile_outputs(spark, tables).collect():
        n, ok, failed = want.pop((r.topic, r.partition)), *[ends[r.topic, r.partition, x] for x in (True, False)]
        assert tuple(r)[2:] == (n, ok, failed, n - ok - failed, 0, 0)
    assert not want


def test_failed_lookups_are_made_again(spark, tables):
    """Against a plain loop over each record's calls."""
    import datetime as dt

    versions, want = plain.versions_by_key(tables), Counter()
    for c in plain.calls(tables):
        attempts, outcome, error, response = 1, c["outcome"], c["error"], c["response"]
        while attempts < 4 and outcome in ("timeout", "transport_error", "server_error"):
            _, status, body, late = plain.call(versions, c["value"], c["timestamp"] + dt.timedelta(minutes=attempts))
            outcome, error = plain.classify(status, body, late)
            response, attempts = plain.decode_body(body) if outcome == "ok" else None, attempts + 1
        want[(c["topic"], c["partition"], c["offset"], c["value"], f"transformed-{c['value']}", attempts, outcome,
              error, *(response or [None] * 4))] += 1
    assert {row[5] for row in want} >= {1, 4}
    assert rows(stream_jobs.enrich_stream_with_retries(spark, tables)) == want


def test_a_retry_waits_for_its_minute_and_survives_restarts(spark):
    """A made-up service that fails for a key until 12:02, and messages of other keys that move the time on."""
    import datetime as dt

    from streamenrich import schemas

    noon = dt.datetime(2026, 3, 1, 12)
    body = '{"someIntData1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}'
    answers = [(1, 7, noon - dt.timedelta(days=1), 503, None, None, "busy", 5), (2, 7, noon + dt.timedelta(minutes=2), 200, None, None, body, 5)]
    run = new_run_dir(spark, "retry-test")
    spark.createDataFrame(answers, schemas.SERVICE_ANSWER).write.parquet(f"{run}/tables/service_answers.parquet")
    left = []
    for offset, (key, seconds) in enumerate([(7, 0), (8, 59), (8, 60), (8, 110), (8, 500)]):
        spark.createDataFrame([(offset, noon + dt.timedelta(seconds=seconds), key)], "offset long, timestamp timestamp, k int").selectExpr(
            "'t' as topic", "0 as partition", "offset", "timestamp", "cast(concat('{\"value\":', k, '}') as binary) as value"
        ).write.parquet(f"{run}/source/{offset}")
        retries.enrich_stream_with_retries(stream_jobs._file_stream(spark, f"{run}/source"), f"{run}/tables", f"{run}/out",
                                           f"{run}/checkpoint").awaitTermination()
        left.append([(r.attempts, r.timestamp.minute) for r in retries.waiting_calls(spark, f"{run}/out").read().collect()])
    assert left == [[(1, 1)], [(1, 1)], [(2, 2)], [(2, 2)], []]
    retries.finish_retries(spark, f"{run}/tables", f"{run}/out")
    got = sorted((r.offset, r.attempts, r.outcome) for r in retries.read_ended(spark, f"{run}/out").collect())
    assert got == [(0, 3, "ok"), *[(i, 1, "client_error") for i in range(1, 5)]]


def test_lost_and_doubled_records_are_reported(spark):
    ids = lambda *offsets: spark.createDataFrame([("t", p, o) for p, o in offsets], "topic string, partition int, offset long")
    records = ids((0, 0), (0, 1), (0, 1), (0, 2), (0, 40_000), (0, 40_001), (1, 0), (2, 5))
    outputs = {"good": ids((0, 0), (0, 1), (0, 40_000), (0, 40_000), (1, 0)), "bad": ids((0, 1), (0, 40_001), (2, 5), (3, 1))}
    assert sorted(map(tuple, reconcile(records, outputs).collect())) == [
        ("t", 0, 5, 4, 2, 1, 2), ("t", 1, 1, 1, 0, 0, 0), ("t", 2, 1, 0, 1, 0, 0)]


def test_late_message_is_not_served_by_a_later_answer(spark):
    """Made-up messages of one key: the second batch holds one from before the cached answer, one served
    by it, and one after it ended."""
    import datetime as dt

    from streamenrich import schemas

    t = dt.datetime(2026, 3, 1, 12)
    answer = [(1, 7, t - dt.timedelta(days=1), 200, None, None,
               '{"someIntData1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}', 5)]
    run = new_run_dir(spark, "late-test")
    spark.createDataFrame(answer, schemas.SERVICE_ANSWER).write.parquet(f"{run}/tables/service_answers.parquet")
    for name, seconds in (("first", [100]), ("second", [20, 130, 170])):
        made = [(s, t + dt.timedelta(seconds=s)) for s in seconds]
        messages = spark.createDataFrame(made, "offset long, timestamp timestamp").selectExpr(
            "'t' as topic", "0 as partition", "offset", "timestamp", "cast('{\"value\":7}' as binary) as value")
        messages.write.parquet(f"{run}/source/{name}")
        q = jobs.enrich_cached_stream(stream_jobs._file_stream(spark, f"{run}/source"), f"{run}/tables",
                                      f"{run}/out", f"{run}/checkpoint")
        q.awaitTermination()
    got = {r.offset: r.from_cache for r in jobs.read_output(spark, f"{run}/out", "cached").collect()}
    assert got == {100: False, 20: False, 130: True, 170: False}


def test_dimension_stream_keeps_the_winning_change_whatever_the_arrival_order(spark):
    import datetime as dt

    from streamenrich import schemas

    t = dt.datetime(2026, 3, 1)
    # Made-up change log: key 1 is deleted after its upsert, but the delete arrives first;
    # key 2 gets two upserts at the same time, told apart by change_id.
    first = [(3, 1, "delete", t + dt.timedelta(hours=2), None, None, None, None),
             (5, 2, "upsert", t, 20, 21, "b", "c")]
    second = [(1, 1, "upsert", t + dt.timedelta(hours=1), 10, 11, "x", "y"),
              (4, 2, "upsert", t, 40, 41, "d", "e"),
              (1, 1, "upsert", t + dt.timedelta(hours=1), 10, 11, "x", "y")]
    run = new_run_dir(spark, "dimension-order-test")
    for i, part in enumerate([first, second]):
        spark.createDataFrame(part, schemas.LOOKUP_CHANGE).write.parquet(f"{run}/source/half={i}")
        q = jobs.dimension_stream(stream_jobs._file_stream(spark, f"{run}/source", schemas.LOOKUP_CHANGE),
                                  f"{run}/out", f"{run}/checkpoint")
        q.awaitTermination()
        assert q.exception() is None
    got = {r.value: (r.someIntData1, r.change_id) for r in jobs.read_dimension(spark, f"{run}/out").collect()}
    assert got == {2: (20, 5)}


def test_only_invalid_records_keep_their_payload_in_memory(spark):
    decoded = jobs.decoded_batch(read_stored_topic(spark, odd_tables(), distinct=False))
    try:
        assert decoded.filter("valid and payload_text is not null").isEmpty()
        assert not decoded.filter("not valid and payload_text is not null").isEmpty()
    finally:
        decoded.unpersist()
