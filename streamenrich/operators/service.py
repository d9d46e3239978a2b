"""Lookup against a remote service: one GET per row, bounded concurrency, a deadline per call.

``call_service`` runs on the executors through ``mapInArrow``. Within each task it keeps a first-in,
first-out window of at most ``capacity`` calls in flight, releases the answers in input order, and gives
each call ``timeout`` seconds from the moment it is due. A call past its deadline is marked ``timed_out``.

A transport answers one call: ``transport.fetch(url, timeout, row) -> (status, body)``. It raises
``TimeoutError`` for a missed deadline; any other exception is a failed connection (status null). A
transport that replays answers attached to the rows instead offers them as expressions,
``columns(timeout)``, so that no row leaves the JVM.
"""

from __future__ import annotations

import threading
import time
import urllib.error
import urllib.request
from collections import deque
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamenrich.functions.payloads import service_url
from streamenrich.session import ensure_workers_can_import

CALL_FIELDS = [
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("timed_out", T.BooleanType()),
]


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, req, fp, code, msg, headers, newurl):
        return None


class HttpTransport:
    """HTTP GET without redirects, auth or body, reusing connections within a task.

    With ``requests`` installed, each task keeps one session whose pool holds ``pool_size``
    connections (the in-flight limit), so calls to the service reuse open connections; otherwise
    each call opens its own with ``urllib``. The timeout bounds each socket operation; the call
    operator enforces the deadline of the whole call.
    """

    def __init__(self, pool_size: int = 100):
        self.pool_size = pool_size
        self._session = None
        self._opener = None
        self._lock = threading.Lock()

    def _requests_session(self):
        try:
            import requests
            from requests.adapters import HTTPAdapter
        except ImportError:
            return None
        session = requests.Session()
        adapter = HTTPAdapter(pool_connections=1, pool_maxsize=self.pool_size, max_retries=0)
        session.mount("http://", adapter)
        session.mount("https://", adapter)
        return session

    def fetch(self, url: str, timeout: float, row=None):
        with self._lock:
            if self._session is None and self._opener is None:
                self._session = self._requests_session()
                if self._session is None:
                    self._opener = urllib.request.build_opener(_NoRedirect)
        if self._session is not None:
            import requests

            try:
                resp = self._session.get(url, timeout=timeout, allow_redirects=False)
            except requests.Timeout as e:
                raise TimeoutError(str(e)) from e
            except requests.RequestException as e:
                raise OSError(str(e)) from e
            named = "charset=" in resp.headers.get("Content-Type", "").lower()
            return resp.status_code, resp.text if named else resp.content.decode("utf-8", errors="replace")
        try:
            with self._opener.open(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else ""
            return e.code, body
        except urllib.error.URLError as e:
            if isinstance(e.reason, TimeoutError):
                raise TimeoutError(str(e)) from e
            raise OSError(str(e)) from e
        except TimeoutError:
            raise

    def __getstate__(self):
        return {"pool_size": self.pool_size}

    def __setstate__(self, state):
        self.__init__(state["pool_size"])


def _ordered_calls(urls, rows, transport, timeout: float, capacity: int, pool=None):
    """Call ``transport`` for each url with at most ``capacity`` calls in flight.

    ``pool`` has ``capacity`` threads and serves all batches of a task. A call that missed its deadline
    keeps its thread until it really ends, so the service never sees more calls at once. The deadline
    counts from the moment a call is due: one that gets no thread in time is not made.
    Returns status, body and timed_out lists in input order.
    """
    n = len(urls)
    status: list = [None] * n
    body: list = [None] * n
    late = [False] * n
    own = pool is None
    pool = pool or ThreadPoolExecutor(max_workers=capacity)

    def one(i, due):
        if time.monotonic() - due >= timeout:
            raise TimeoutError
        try:
            answer = transport.fetch(urls[i], timeout, rows[i] if rows is not None else None)
        except TimeoutError:
            raise
        except Exception:  # whatever breaks a call fails its row, not the job
            answer = None, None
        if time.monotonic() - due > timeout:
            raise TimeoutError
        return answer

    window: deque = deque()
    nxt = 0
    try:
        while nxt < n or window:
            while nxt < n and len(window) < capacity:
                due = time.monotonic()
                window.append((nxt, due, pool.submit(one, nxt, due)))
                nxt += 1
            i, due, call = window.popleft()
            try:
                status[i], body[i] = call.result(timeout=max(due + timeout - time.monotonic(), 0.0))
            except TimeoutError:
                late[i] = True
                call.cancel()
    finally:
        if own:
            pool.shutdown(wait=False, cancel_futures=True)
    return status, body, late


def call_service(df: DataFrame, base_url: str, transport=None, key: str = "value",
                 timeout: float = 2.0, capacity: int = 100, partitions: int | None = None,
                 row_columns: list[str] | None = None, by_key: bool = False) -> DataFrame:
    """Call ``GET {base_url}/value/{key}`` once per row; add url, status, body and timed_out.

    ``status`` and ``body`` are the service's answer (null status: the connection failed) and stay
    null when the call timed out. ``row_columns`` are passed to the transport with each call.
    ``partitions`` first spreads the rows over that many tasks, which bounds the load per task and
    multiplies the calls in flight; with ``by_key`` the rows are hash-partitioned on the key
    instead, so that each key's calls come from one task in input order (a hot key then loads
    one task). Filters and projections do not pass through this step, so apply them before it.
    Rows travel as Arrow batches; the other columns pass through unchanged.
    """
    transport = transport if transport is not None else HttpTransport()
    if partitions:
        df = df.repartition(partitions, key) if by_key else df.repartition(partitions)
    df = df.withColumn("url", service_url(base_url, F.col(key)))
    for name in ("status", "body", "timed_out"):
        if name in df.columns:
            df = df.drop(name)
    if hasattr(transport, "columns"):
        return df.withColumns(transport.columns(timeout))
    ensure_workers_can_import(df.sparkSession)
    out_schema = T.StructType(df.schema.fields + CALL_FIELDS[1:])
    cols = list(row_columns or [])

    def run(batches):
        import pyarrow as pa

        pool = ThreadPoolExecutor(max_workers=capacity)
        for rb in batches:
            rows = rb.select(cols).to_pylist() if cols else None
            s, b, l = _ordered_calls(rb["url"].to_pylist(), rows, transport, timeout, capacity, pool)
            yield pa.RecordBatch.from_arrays(
                [*rb.columns, pa.array(s, pa.int32()), pa.array(b, pa.string()), pa.array(l, pa.bool_())],
                names=[*rb.schema.names, "status", "body", "timed_out"])
        pool.shutdown(wait=False, cancel_futures=True)

    return df.mapInArrow(run, out_schema)


class RecordedService:
    """Replays a scripted service whose answers are attached to each row.

    ``attach_recorded_answers`` finds, for each row, the answer version the service gives at the
    row's time; this transport plays it back: the version's status and body, a 404 ``Not Found``
    at once when no version exists, and a missed deadline when the version's delay exceeds it.
    Nothing is slept, so a replay runs at the speed of the data.
    """

    def __init__(self, prefix: str = "answer_"):
        self.prefix = prefix

    def answer(self, row: dict, timeout: float) -> tuple:
        """``status, body, timed_out`` of one row."""
        if row[self.prefix + "id"] is None:
            return 404, "Not Found", False
        if (row[self.prefix + "delay_ms"] or 0) > round(timeout * 1000):
            return None, None, True
        return row[self.prefix + "status"], row[self.prefix + "body"], False

    def columns(self, timeout: float) -> dict[str, Column]:
        """The answer of every row at once."""
        found = F.col(self.prefix + "id").isNotNull()
        late = found & (F.coalesce(F.col(self.prefix + "delay_ms"), F.lit(0)) > round(timeout * 1000))

        def answer(recorded: str, missing) -> Column:
            return F.when(late, None).when(found, F.col(self.prefix + recorded)).otherwise(F.lit(missing))

        return {"status": answer("status", 404).cast("int"), "body": answer("body", "Not Found"), "timed_out": late}


def recorded_answers_index(answers: DataFrame, key: str = "value", prefix: str = "answer_"):
    """An as-of index of a recorded service's answer versions (see ``attach_recorded_answers``)."""
    from streamenrich.operators.asof import AsOfIndex

    versions = answers.select(
        key, F.col("answer_id").alias("id"), "valid_from", "status", "body", "delay_ms")
    return AsOfIndex(versions, key=key, version_time="valid_from", tiebreak="id", prefix=prefix)


def attach_recorded_answers(rows: DataFrame, answers: DataFrame | None = None, key: str = "value",
                            time_col: str = "timestamp", prefix: str = "answer_",
                            index=None) -> DataFrame:
    """Attach to each row the answer version of its key that is current at its time.

    Adds ``{prefix}id``, ``valid_from``, ``status``, ``body`` and ``delay_ms`` (null when the service
    has no version then). Ties in ``valid_from`` go to the greater ``answer_id``. A prepared
    ``index`` (``recorded_answers_index``) may stand in for ``answers``.
    """
    if index is None:
        index = recorded_answers_index(answers, key, prefix)
    return index.join(rows, time_col)
