"""The call operator with stub transports: in-flight limit, order, deadlines and failures."""

import sys
import threading
import time

from pyspark import cloudpickle

from streamenrich.operators.service import _ordered_calls, call_service


class SleepyTransport:
    """A made-up service: answers 200 with the key after a delay set per key."""

    def __init__(self, delays):
        self.delays = delays
        self.lock = threading.Lock()
        self.in_flight = 0
        self.peak = 0

    def fetch(self, url, timeout, row=None):
        key = int(url.rsplit("/", 1)[1])
        with self.lock:
            self.in_flight += 1
            self.peak = max(self.peak, self.in_flight)
        try:
            d = self.delays.get(key, 0.01)
            if d == "refuse":
                raise ConnectionRefusedError("made-up refusal")
            time.sleep(d)
            return 200, f'{{"k":{key}}}'
        finally:
            with self.lock:
                self.in_flight -= 1

    def __getstate__(self):
        return {"delays": self.delays}

    def __setstate__(self, state):
        self.__init__(state["delays"])


# Workers receive the stub by value, as they cannot import the test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _urls(keys):
    return [f"http://service.invalid/value/{k}" for k in keys]


def test_never_more_than_capacity_in_flight():
    t = SleepyTransport({})
    status, body, late = _ordered_calls(_urls(range(60)), None, t, timeout=2.0, capacity=7)
    assert t.peak <= 7 and t.peak >= 2
    assert status == [200] * 60 and not any(late)


def test_answers_keep_input_order_when_they_finish_in_reverse():
    keys = list(range(10))
    t = SleepyTransport({k: 0.2 - 0.02 * k for k in keys})
    status, body, late = _ordered_calls(_urls(keys), None, t, timeout=2.0, capacity=10)
    assert body == [f'{{"k":{k}}}' for k in keys]


def test_late_answer_times_out_alone():
    t = SleepyTransport({3: 0.6})
    status, body, late = _ordered_calls(_urls(range(6)), None, t, timeout=0.3, capacity=3)
    assert late == [False, False, False, True, False, False]
    assert status[3] is None and body[3] is None
    assert status[:3] == [200] * 3 and status[4:] == [200] * 2


def test_refused_connection_gives_null_status_and_continues():
    t = SleepyTransport({2: "refuse"})
    status, body, late = _ordered_calls(_urls(range(4)), None, t, timeout=1.0, capacity=2)
    assert status == [200, 200, None, 200] and late == [False] * 4


def test_call_service_on_spark_keeps_rows_and_adds_answers(spark):
    df = spark.createDataFrame([(i, k) for i, k in enumerate([5, -3, 5, 7])], "seq long, value int")
    out = call_service(df, "http://service.invalid", SleepyTransport({}), capacity=2).orderBy("seq")
    rows = out.collect()
    assert [r.url for r in rows] == _urls([5, -3, 5, 7])
    assert [r.status for r in rows] == [200] * 4
    assert [r.timed_out for r in rows] == [False] * 4


def test_call_service_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "seq long, value int")
    out = call_service(df, "http://service.invalid", SleepyTransport({}))
    assert out.columns == ["seq", "value", "url", "status", "body", "timed_out"]
    assert out.count() == 0


def test_calls_can_be_partitioned_by_key(spark):
    from pyspark.sql import functions as F

    keys = [k % 5 for k in range(40)]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "seq long, value int")
    out = call_service(df, "http://service.invalid", SleepyTransport({}), partitions=3, by_key=True)
    tasks = out.withColumn("task", F.spark_partition_id()).groupBy("value").agg(
        F.countDistinct("task").alias("n")).collect()
    assert len(tasks) == 5 and all(r.n == 1 for r in tasks)
    assert out.count() == 40


def test_calls_that_time_out_stay_within_the_limit():
    """A made-up service that never answers in time, over several batches of one task."""
    import threading
    import time
    from concurrent.futures import ThreadPoolExecutor

    from streamenrich.operators.service import _ordered_calls

    class Slow:
        def __init__(self):
            self.lock, self.now, self.most = threading.Lock(), 0, 0

        def fetch(self, url, timeout, row):
            with self.lock:
                self.now += 1
                self.most = max(self.most, self.now)
            time.sleep(3 * timeout)
            with self.lock:
                self.now -= 1
            return 200, "late"

    slow = Slow()
    with ThreadPoolExecutor(max_workers=5) as pool:
        for _batch in range(4):
            status, _body, late = _ordered_calls(["u"] * 12, None, slow, 0.05, 5, pool)
            assert all(late) and status == [None] * 12
    assert slow.most == 5


def test_http_bodies_and_cut_off_answers():
    """Answers of a made-up session: UTF-8 text without a charset, and one whose body breaks off."""
    from http.client import IncompleteRead

    from streamenrich.operators.service import HttpTransport, _ordered_calls

    class Answer:
        status_code, headers, content, text = 200, {"Content-Type": "text/plain"}, "é".encode(), "garbled"

    class Session:
        def get(self, url, **options):
            if url == "cut":
                raise IncompleteRead(b"{")
            return Answer()

    transport = HttpTransport()
    transport._session = Session()
    assert _ordered_calls(["whole", "cut"], None, transport, 5.0, 2) == ([200, None], ["é", None], [False, False])
