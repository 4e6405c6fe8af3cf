"""Fetch raw responses from the legislative web services as Spark jobs.

Requests run on executors inside ``mapInPandas`` or ``mapInArrow``. Each job lands the **raw**
response (request key, fetch time, status, body, error) and nothing else:
parsing happens afterwards in native expressions, so landed responses can be
replayed and re-parsed without calling the services again.

The HTTP client is injected as a *transport*: a picklable callable taking a
request dict and returning ``(http_status, body, error)``. The request dict
holds the service parameters plus every column of the input row, so a
transport can use whatever the planner attached. Credentials belong inside
the transport, never in rows or options. A transport that raises lands a row
with status 0 and the error text.

Quotas are shared: with ``tasks`` concurrent tasks and a budget of ``rate``
requests per second, each task waits ``tasks / rate`` seconds between its
requests and starts at a staggered offset. Adding executors therefore
cannot exceed the quota. Speculative execution would duplicate requests
and should stay off for these jobs; every action on the returned DataFrame
calls the services again, so write it once and derive everything from the
landed copy.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from itertools import chain, count, groupby
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise import config
from billwise.session import ship_package

Transport = Callable[[dict], tuple]

SUMMARY_LANDING_SCHEMA = (
    "request_id bigint, search_text string, state_code string, fetched_at timestamp, "
    "http_status int, body string, error string"
)
SPONSOR_LANDING_SCHEMA = (
    "request_id bigint, jurisdiction string, session string, identifiers array<string>, "
    "fetched_at timestamp, http_status int, body string, error string"
)
COMMITTEE_LANDING_SCHEMA = (
    "request_id bigint, jurisdiction string, chamber string, page int, per_page int, "
    "fetched_at timestamp, http_status int, body string, error string"
)
BILL_LIST_LANDING_SCHEMA = (
    "request_id bigint, requested_session bigint, fetched_at timestamp, http_status int, body string, error string, "
    "part int"
)
BILL_LIST_ARROW_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "requested_session": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
        "part": pa.int32(),
    }
)
# A bill list may be longer than a worker's memory, so it lands in rows of at most so many characters.
BILL_LIST_PART_CHARACTERS = 4_000_000


@dataclass(frozen=True)
class Pacing:
    """A request budget shared by ``tasks`` concurrent tasks.

    ``rate`` is requests per second for the whole job (None: unpaced);
    ``pause`` is an extra fixed wait after each request of one task.
    """

    rate: float | None = None
    tasks: int = 1
    pause: float = 0.0

    def interval(self) -> float:
        spacing = self.tasks / self.rate if self.rate else 0.0
        return max(spacing, self.pause)


class Pacer:
    """Spaces one task's requests by the pacing interval, with a staggered start."""

    def __init__(self, pacing: Pacing, clock=time.monotonic, sleep=time.sleep, slot: int = 0):
        self.interval = pacing.interval()
        self.clock, self.sleep = clock, sleep
        self.next_at = clock() + (slot % max(pacing.tasks, 1)) * self.interval / max(pacing.tasks, 1)

    def wait(self) -> None:
        now = self.clock()
        if now < self.next_at:
            self.sleep(self.next_at - now)
        self.next_at = max(now, self.next_at) + self.interval


def new_request_id() -> int:
    return uuid.uuid4().int & ((1 << 63) - 1)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _call(transport: Transport, request: dict) -> tuple[int, str | None, str | None]:
    try:
        status, body, error = transport(request)
        return int(status), body, error
    except Exception as exc:  # the service failed; land the failure instead of failing the job
        return 0, None, f"{type(exc).__name__}: {exc}"


def _slot() -> int:
    ctx = TaskContext.get()
    return ctx.partitionId() if ctx is not None else 0


def _records(pdf: pd.DataFrame) -> list[dict]:
    return pdf.to_dict(orient="records")


def _with_timestamps(frame: pd.DataFrame) -> pd.DataFrame:
    if "fetched_at" in frame:
        frame["fetched_at"] = pd.to_datetime(frame["fetched_at"])
    return frame


def fetch_per_key(
    keys: DataFrame,
    transport: Transport,
    state: str = config.DEFAULT_STATE,
    pacing: Pacing = Pacing(config.SUMMARY_REQUESTS_PER_SECOND),
    tasks: int | None = None,
    clock=time.monotonic,
    sleep=time.sleep,
) -> DataFrame:
    """One summary search per distinct ``search_text`` within ``state``; raw responses landed."""
    tasks = tasks or pacing.tasks
    pacing = Pacing(pacing.rate, tasks, pacing.pause)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pacer = Pacer(pacing, clock, sleep, _slot())
        for pdf in batches:
            out = []
            for row in _records(pdf):
                pacer.wait()
                request = {"service": "summaries", "state": state, **row}
                status, body, error = _call(transport, request)
                out.append((new_request_id(), row["search_text"], state, _utc_now(), status, body, error))
            yield _with_timestamps(pd.DataFrame(out, columns=[c.split()[0] for c in SUMMARY_LANDING_SCHEMA.split(", ")]))

    ship_package(keys.sparkSession)
    distinct = keys.dropDuplicates(["search_text"])
    return distinct.repartition(tasks).mapInPandas(run, SUMMARY_LANDING_SCHEMA)


def fetch_batches(
    batches: DataFrame,
    transport: Transport,
    jurisdiction: str = config.DEFAULT_STATE,
    session: str = config.DEFAULT_SPONSOR_SESSION,
    pacing: Pacing = Pacing(config.SPONSOR_REQUESTS_PER_SECOND),
    tasks: int | None = None,
    clock=time.monotonic,
    sleep=time.sleep,
) -> DataFrame:
    """One sponsor request per batch of keys (column ``keys``); raw responses landed."""
    tasks = tasks or pacing.tasks
    pacing = Pacing(pacing.rate, tasks, pacing.pause)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pacer = Pacer(pacing, clock, sleep, _slot())
        for pdf in frames:
            out = []
            for row in _records(pdf):
                keys = [str(k) for k in row["keys"]]
                pacer.wait()
                request = {"service": "sponsors", "jurisdiction": jurisdiction, "session": session, **row, "keys": keys}
                status, body, error = _call(transport, request)
                out.append((new_request_id(), jurisdiction, session, keys, _utc_now(), status, body, error))
            yield _with_timestamps(pd.DataFrame(out, columns=[c.split()[0] for c in SPONSOR_LANDING_SCHEMA.split(", ")]))

    ship_package(batches.sparkSession)
    return batches.repartition(tasks).mapInPandas(run, SPONSOR_LANDING_SCHEMA)


def _page_has_results(status: int, body: str | None) -> bool:
    if status != 200 or not body:
        return False
    try:
        parsed = json.loads(body)
    except ValueError:
        return False
    results = parsed.get("results") if isinstance(parsed, dict) else None
    return isinstance(results, list) and len(results) > 0


def crawl_pages(
    scopes: DataFrame,
    transport: Transport,
    per_page: int = config.COMMITTEE_PAGE_SIZE,
    pacing: Pacing = Pacing(pause=config.COMMITTEE_PAGE_PAUSE_SECONDS),
    tasks: int | None = None,
    clock=time.monotonic,
    sleep=time.sleep,
) -> DataFrame:
    """Walk the committee pages of each (jurisdiction, chamber) scope in order.

    Pages 1, 2, ... are requested until one fails, does not parse or has an
    empty results list; every page requested is landed, including the one
    that ended the walk. A scope with a ``next_page`` begins there, which takes up
    an earlier walk. Scopes are independent and run in parallel.
    """
    tasks = tasks or max(pacing.tasks, 1)
    pacing = Pacing(pacing.rate, tasks, pacing.pause)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pacer = Pacer(pacing, clock, sleep, _slot())
        for pdf in frames:
            for row in _records(pdf):
                for page in count(int(row.get("next_page", 1))):
                    pacer.wait()
                    request = {"service": "committees", **row, "page": page, "per_page": per_page}
                    status, body, error = _call(transport, request)
                    landed = (new_request_id(), row["jurisdiction"], row["chamber"], page, per_page, _utc_now(), status, body, error)
                    yield _with_timestamps(
                        pd.DataFrame([landed], columns=[c.split()[0] for c in COMMITTEE_LANDING_SCHEMA.split(", ")])
                    )
                    if not _page_has_results(status, body):
                        break

    ship_package(scopes.sparkSession)
    distinct = scopes.dropDuplicates(["jurisdiction", "chamber"])
    return distinct.repartition(tasks).mapInPandas(run, COMMITTEE_LANDING_SCHEMA)


def _parts(body: str | Iterable[str], size: int) -> Iterator[str]:
    """The text of ``body``, a string or the pieces of one, in parts of at most ``size`` characters."""
    held, length = [], 0
    for piece in [body] if isinstance(body, str) else body:
        for start in range(0, len(piece), size):
            text = piece[start : start + size]
            if length + len(text) > size:
                yield "".join(held)
                held, length = [], 0
            held.append(text)
            length += len(text)
    yield "".join(held)


def _landed_parts(status: int, body: str | Iterable[str] | None, error: str | None, size: int) -> Iterator[tuple]:
    """(status, body, error, part) of each row that a response lands as."""
    part = 0
    try:
        for text in [None] if body is None else _parts(body, size):
            yield status, text, error, part
            part += 1
    except Exception as exc:  # the download broke off; land that too
        yield 0, None, f"{type(exc).__name__}: {exc}", part


def fetch_bill_lists(
    sessions: DataFrame,
    transport: Transport,
    pacing: Pacing = Pacing(),
    tasks: int | None = None,
    clock=time.monotonic,
    sleep=time.sleep,
    part_size: int = BILL_LIST_PART_CHARACTERS,
) -> DataFrame:
    """Download each requested session's keyed bill list; raw responses landed with the session.

    The transport may return the body as an iterable of strings, which is read
    while it is landed. A response lands as one row per ``part_size`` characters,
    numbered by ``part``; ``bill_lists.whole_bill_lists`` joins them. A download
    that breaks off ends with a part of status 0 and the error.

    A session is requested once. If ``sessions`` has a column ``part``, a session
    may have several rows: the request holds the first, and all of them in that
    order as the iterator ``rows``, so that long recorded answers can be attached.
    """
    tasks = tasks or max(pacing.tasks, 1)
    pacing = Pacing(pacing.rate, tasks, pacing.pause)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pacer = Pacer(pacing, clock, sleep, _slot())
        # Only the row in use becomes Python objects; a batch of long texts takes several times its size as such.
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        for session, own in groupby(rows, lambda row: row["requested_session"]):
            first = next(own)
            pacer.wait()
            response = _call(transport, {"service": "bill_lists", **first, "rows": chain([first], own)})
            request = (new_request_id(), int(session), _utc_now())
            for landed in _landed_parts(*response, part_size):
                row = dict(zip(BILL_LIST_ARROW_SCHEMA.names, (*request, *landed)))
                yield pa.RecordBatch.from_pylist([row], schema=BILL_LIST_ARROW_SCHEMA)

    ship_package(sessions.sparkSession)
    if "part" in sessions.columns:
        order = ["requested_session", "part"]
        dealt = sessions.repartition(tasks, "requested_session").dropDuplicates(order).sortWithinPartitions(*order)
    else:
        dealt = sessions.dropDuplicates(["requested_session"]).repartition(tasks)
    return dealt.mapInArrow(run, BILL_LIST_LANDING_SCHEMA)


def requested_sessions(entries: DataFrame) -> DataFrame:
    """The sessions a bill-list refresh asks for: every session landed so far."""
    return entries.select("requested_session").where(F.col("requested_session").isNotNull()).distinct()
