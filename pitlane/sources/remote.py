"""The remote timing service, asked in rounds of many requests.

A request is text such as ``drivers?session_key=9018``; the service answers
with a status and a JSON array of records. Requests are rows: each round sends
open ones in parallel and stages every answer, failed ones included, so no
answer is lost when another request fails.

* 200 with a complete array, and 404 (no data), settle a request.
* 429 means rate limited: whoever gets it sends nothing more in that round, and
  the next round starts ``2**n`` seconds after a request's refusal number n
  (from 0), or after round number n in a row that got nothing but refusals.
  The seventh refusal ends the run.
* Any other status, a dropped connection (status null) or a cut-off body also
  ends the run; a later run asks again.

A transport has ``send(requests) -> DataFrame`` of (request, status, body) with
the answers it got; requests it did not come to are left out.
:class:`HttpTransport` is the live service; tests and stand-ins bring their own.
"""

from __future__ import annotations

import http.client
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from pitlane.functions.json_types import fields_by_name, is_json_array, records_as_sent
from pitlane.functions.timestamps import format_instant_utc, parse_instant
from pitlane.operators.sizing import broadcast_if_small, local_if_small
from pitlane.session import fresh_folder, ship_package
from pitlane.sources.tables import CHANNELS

MAX_REFUSALS = 7
PAUSE_AFTER_SUCCESS_S = 1.0
REQUEST_TIMEOUT_S = 60.0

ANSWER_SCHEMA = "request string, status int, body string"


class DownloadStopped(RuntimeError):
    """Some requests failed; everything finished before is stored, and a new run asks for the rest.

    ``missing`` lists the open requests with the reason of each.
    """

    def __init__(self, message: str, missing: DataFrame | None = None):
        super().__init__(message)
        self.missing = missing


def request_url(base_url: str, request: str) -> str:
    """The address of a request, with names and values percent-encoded."""
    endpoint, _, query = request.partition("?")
    pairs = [p.partition("=")[::2] for p in re.split(r"&(?=\w+[<>]?=)", query)] if query else []
    encoded = f"?{urllib.parse.urlencode(pairs)}" if pairs else ""
    return f"{base_url.rstrip('/')}/{endpoint}{encoded}"


def http_get(url: str) -> tuple[int | None, str | None]:
    """Status and body of a GET request; (None, None) when the connection fails before the whole answer is in."""
    ask = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(ask, timeout=REQUEST_TIMEOUT_S) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


class HttpTransport:
    """Sends requests from ``parallelism`` tasks that together keep the rate of one client.

    A task ends its round at the first answer other than 200 or 404, and after
    ``per_round`` requests at the latest, so that the others soon wait as well.
    """

    def __init__(
        self,
        base_url: str,
        parallelism: int = 4,
        get: Callable[[str], tuple[int | None, str | None]] = http_get,
        sleep: Callable[[float], None] = time.sleep,
        per_round: int = 5,
    ):
        self.base_url, self.parallelism, self.get, self.sleep, self.per_round = base_url, parallelism, get, sleep, per_round

    def send(self, requests: DataFrame) -> DataFrame:
        ship_package(requests.sparkSession)
        base_url, get, sleep, per_round = self.base_url, self.get, self.sleep, self.per_round
        pause = PAUSE_AFTER_SUCCESS_S * self.parallelism

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([("request", pa.string()), ("status", pa.int32()), ("body", pa.string())])
            left = per_round
            for request in (r for batch in batches for r in batch.column(0).to_pylist()):
                if not left:
                    continue
                status, body = get(request_url(base_url, request))
                # One answer at a time: bodies never pile up in a worker.
                yield pa.record_batch([[request], [status], [body]], schema=schema)
                left = left - 1 if status in (200, 404) else 0
                if status == 200:
                    sleep(pause)

        # In a new order each time, so that a request that always fails does not keep others waiting.
        shuffled = requests.select("request").repartition(self.parallelism).sortWithinPartitions(F.rand())
        return shuffled.mapInArrow(run, ANSWER_SCHEMA)


class AnswerLog:
    """Every answer of the service by round, in one folder; a later run with the same folder goes on from there."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.folder = spark, folder or fresh_folder(spark, "answers")
        self.rounds = (self.answers().agg(F.max("round")).first()[0] or 0) if folder else 0

    def answers(self) -> DataFrame:
        """(request, status, body, settled, round), rounds counting from 1."""
        try:
            return self.spark.read.schema(f"{ANSWER_SCHEMA}, settled boolean, round int").parquet(self.folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{ANSWER_SCHEMA}, settled boolean, round int")

    def append(self, answers: DataFrame) -> None:
        whole = (F.col("status") == 200) & is_json_array("body")
        settled = F.coalesce((F.col("status") == 404) | whole, F.lit(False))
        self.rounds += 1
        answers.select("request", "status", "body", settled.alias("settled")).write.parquet(f"{self.folder}/round={self.rounds}")

    def last_answers(self, requests: DataFrame) -> DataFrame:
        """The last answer to each request, with the ``reason`` why it is not settled, or null."""
        last = self.answers().groupBy("request").agg(F.max("round").alias("round"))
        last = broadcast_if_small(requests.select("request").distinct().join(last, "request", "left"))
        answered = self.answers().join(last.where("round is not null"), ["request", "round"]).drop("round")
        reason = (
            F.when(F.col("status").isNull(), "dropped").when(F.col("status") == 200, "cut off").otherwise(F.col("status").cast("string"))
        )
        unsent = last.where("round is null").select(
            "request", F.lit(None).cast("int").alias("status"), F.lit(None).cast("string").alias("body"),
            F.lit(False).alias("settled"), F.lit("not sent").alias("reason"),
        )
        return answered.withColumn("reason", F.when(~F.col("settled"), reason)).unionByName(unsent)


def settle(
    transport, requests: DataFrame, sleep: Callable[[float], None] = time.sleep, log: AnswerLog | None = None
) -> DataFrame:
    """One run: ask until every request is settled or one fails.

    Returns (request, status, body, settled, reason) with each different
    request's last answer, read from staged files: later steps never ask again.
    Requests that the log has settled before are not sent.
    """
    log = log or AnswerLog(requests.sparkSession)
    asked, _ = local_if_small(requests.select("request").distinct())
    n_asked, first, in_vain = asked.count(), log.rounds + 1, 0
    while True:
        known = log.answers().where("settled").select("request")
        log.append(transport.send(asked.join(known, "request", "left_anti")))
        per_request = log.answers().join(F.broadcast(asked), "request").groupBy("request").agg(
            F.max("settled").alias("settled"),
            F.max("round").alias("round"),
            F.count_if((F.col("round") >= first) & (F.col("status") == 429)).alias("refusals"),
            F.count_if((F.col("round") >= first) & ~F.col("settled") & ~F.col("status").eqNullSafe(429)).alias("errors"),
        )
        now = per_request.agg(
            F.count_if("settled").alias("settled"),
            F.count_if(F.col("round") == log.rounds).alias("answered"),
            F.count_if(F.col("settled") & (F.col("round") == log.rounds)).alias("new"),
            F.max(F.when(~F.col("settled") & (F.col("round") == log.rounds), F.col("refusals"))).alias("refusals"),
            F.max("errors").alias("errors"),
        ).first()
        in_vain = 1 if now["new"] else in_vain + 1
        refusals = max(now["refusals"], in_vain) if now["refusals"] else 0
        if refusals:
            sleep(2.0 ** (refusals - 1))
        if now["settled"] == n_asked or not now["answered"] or now["errors"] or refusals >= MAX_REFUSALS:
            return log.last_answers(asked)


def settle_over_runs(
    transport,
    requests: DataFrame,
    sleep: Callable[[float], None] = time.sleep,
    log: AnswerLog | None = None,
    idle_runs: int | None = 3,
) -> DataFrame:
    """Like :func:`settle`, but asks for failed requests again in further runs.

    It ends when all are settled, when a run gets no answer at all, or after
    ``idle_runs`` runs in a row that settled nothing more. What is still open
    then has ``settled`` false and a ``reason``.
    """
    log = log or AnswerLog(requests.sparkSession)
    asked, _ = local_if_small(requests.select("request").distinct())
    still_open, n_answers, idle = asked.count(), log.answers().count(), 0
    while still_open and (idle_runs is None or idle < idle_runs):
        now_open = settle(transport, asked, sleep, log).where("not settled").count()
        idle = 0 if now_open < still_open else idle + 1
        still_open, last = now_open, n_answers
        n_answers = log.answers().count()
        if n_answers == last:
            break
    return log.last_answers(asked)


def failures(answers: DataFrame) -> str | None:
    """What to report about requests that are not settled, or None."""
    failed = answers.where("reason is not null")
    first = failed.orderBy(F.col("reason") == "not sent", "request").select("request", "reason").first()
    return None if first is None else f"{failed.count()} requests unfinished, first {first['request']}: {first['reason']}"


@dataclass
class Fetched:
    """Rows of some tasks, the tasks that are finished, and what stopped the others."""

    rows: DataFrame
    finished: DataFrame
    error: str | None = None
    missing: DataFrame | None = None


def short_instant(instant: str) -> Column:
    """UTC text as the service writes it: no fraction on a whole second."""
    return F.regexp_replace(format_instant_utc(instant), r"\.000000", "")


def chunk_request() -> Column:
    """The car data request of a chunk task."""
    number = lambda c: F.col(c).cast("string")
    return F.concat(
        F.lit("car_data?session_key="), number("session_key"), F.lit("&driver_number="), number("driver_number"),
        F.lit("&date>="), short_instant("chunk_start"), F.lit("&date<="), short_instant("chunk_end"),
    )


#: Every field of a record, by name; numbers keep the text they were sent with.
WHOLE_RECORD = "fields array<struct<name: string, value: string>>"


class RemoteSampleSource:
    """Fetches chunk tasks from the service, as channels or (``whole``) as all fields of each record."""

    #: Tasks whose chunks are stored together: under an hour of requests at one a second.
    batch_tasks = 2_000

    def __init__(self, transport, whole: bool = False, sleep: Callable[[float], None] = time.sleep):
        self.transport, self.whole, self.sleep = transport, whole, sleep

    def stage(self, tasks: DataFrame) -> DataFrame:
        """Each task with the status and raw body of its last answer."""
        # Broadcast, so that the bodies stay where they are.
        asked = broadcast_if_small(tasks.withColumn("request", chunk_request()))
        return asked.join(settle(self.transport, asked, self.sleep), "request")

    def fetch(self, tasks: DataFrame) -> Fetched:
        staged = self.stage(tasks)
        finished = staged.where("settled").select(*tasks.columns)
        missing = staged.where("not settled").select("request", "reason")
        return Fetched(records_of(staged, self.whole), finished, failures(staged), missing)


def records_of(staged: DataFrame, whole: bool = False) -> DataFrame:
    """Records inside each task's [start, end); channels that aren't whole numbers are null."""
    records = staged.where("settled and status = 200").select(
        "session_key", "driver_number", "chunk_number", "chunk_start", "chunk_end",
        F.explode(records_as_sent("body")).alias("r"),
    ).withColumn("date", parse_instant(F.col("r")["date"]))
    inside = records.where((F.col("date") >= F.col("chunk_start")) & (F.col("date") < F.col("chunk_end")))
    if whole:
        values = [fields_by_name(F.col("r")).alias("fields")]
    else:
        values = [F.col("r")[c].try_cast("bigint").alias(c) for c in CHANNELS]
    return inside.select("session_key", "driver_number", "chunk_number", "date", *values)


def session_samples(transport, roster: DataFrame, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """All records of each (session_key, driver_number), asked for without time bounds.

    An error status, 404 included, fails the job.
    """
    request = F.format_string("car_data?session_key=%d&driver_number=%d", "session_key", "driver_number")
    answers = settle(transport, roster.select(request.alias("request")), sleep)
    answers = answers.withColumn("reason", F.when(F.col("status") == 404, "404").otherwise(F.col("reason")))
    if (error := failures(answers)) is not None:
        raise DownloadStopped(error, answers.where("reason is not null").select("request", "reason"))
    records = answers.select(F.explode(records_as_sent("body")).alias("r"))
    names = ["session_key", "driver_number", *CHANNELS]
    return records.select(*[F.col("r")[c].try_cast("bigint").alias(c) for c in names], F.col("r")["date"].alias("date"))


CATALOG_SCHEMAS = {
    "meetings": "meeting_key bigint, year bigint, country_name string, meeting_name string, "
    "meeting_official_name string, circuit_short_name string, location string, gmt_offset string, date_start string",
    "sessions": "session_key bigint, meeting_key bigint, session_name string, session_type string, date_start string, "
    "date_end string, gmt_offset string, year bigint, country_name string",
    "drivers": "session_key bigint, meeting_key bigint, driver_number bigint, name_acronym string, full_name string, "
    "broadcast_name string, team_name string, team_colour string, country_code string",
}


def catalog_types(endpoint: str) -> dict[str, str]:
    """Names and types of the known fields of an endpoint's records."""
    return dict(field.split(" ") for field in CATALOG_SCHEMAS[endpoint].split(", "))


def catalog_records(answers: DataFrame, endpoint: str) -> DataFrame:
    """The meetings, sessions or drivers in some settled answers: known fields typed, and all ``fields`` as sent."""
    records = answers.where("settled and status = 200").select(F.explode(records_as_sent("body")).alias("r"))
    typed = [F.col("r")[name].try_cast(kind).alias(name) for name, kind in catalog_types(endpoint).items()]
    return records.select(*typed, fields_by_name(F.col("r")).alias("fields"))


#: Seconds before each time a catalog lookup is sent, until it is no longer refused.
LOOKUP_WAITS = (0.0, *(2.0**n for n in range(MAX_REFUSALS - 1)))
FILTER_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


class TimingCatalogDataSource(DataSource):
    """``spark.read.format("timing_catalog")``: meetings, sessions or drivers of the timing service.

    Options: ``endpoint`` and ``base_url``, and ``parallelism``, the number of
    tasks that may run at once. Conditions ``column = value`` and ``column in
    (values)`` become part of the requests: one request, and one partition, for
    each combination of values. ``get`` and ``sleep`` can be replaced in a subclass.
    """

    get = staticmethod(http_get)
    sleep = staticmethod(time.sleep)

    @classmethod
    def name(cls) -> str:
        return "timing_catalog"

    def schema(self) -> str:
        return CATALOG_SCHEMAS[self.options["endpoint"]]

    def reader(self, schema):
        return TimingCatalogReader(dict(self.options), self.get, self.sleep)


@dataclass
class Lookup(InputPartition):
    """One request of the catalog, and how long its task pauses after it."""

    request: str
    pause: float


class TimingCatalogReader(DataSourceReader):
    def __init__(self, options: dict, get, sleep):
        self.endpoint, self.base_url, self.get, self.sleep = options["endpoint"], options.get("base_url", ""), get, sleep
        self.parallelism = int(options.get("parallelism", 1))
        self.asked: dict[str, list] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = [f.value] if isinstance(f, EqualTo) else list(f.value) if isinstance(f, In) else []
            if values and len(f.attribute) == 1 and f.attribute[0] not in self.asked:
                self.asked[f.attribute[0]] = values
            # Spark also checks every condition itself: the service may send more than it was asked for.
            yield f

    def partitions(self) -> list[Lookup]:
        wanted = [[f"{name}={value}" for value in values] for name, values in self.asked.items()]
        requests = ["&".join(pairs) for pairs in product(*wanted)]
        # Tasks that run side by side together keep the rate of one client.
        pause = PAUSE_AFTER_SUCCESS_S * min(self.parallelism, len(requests)) if len(requests) > 1 else 0.0
        return [Lookup(f"{self.endpoint}?{r}" if r else self.endpoint, pause) for r in requests]

    def read(self, partition: Lookup) -> Iterator[tuple]:
        for wait in LOOKUP_WAITS:
            self.sleep(wait)
            status, body = self.get(request_url(self.base_url, partition.request))
            if status != 429:
                break
        if status not in (200, 404):
            raise DownloadStopped(f"{partition.request}: {status or 'dropped'}")
        for record in json.loads(body) if status == 200 else []:
            yield tuple(
                None if (value := record.get(name)) is None else int(value) if kind == "bigint" else str(value)
                for name, kind in catalog_types(self.endpoint).items()
            )
        self.sleep(partition.pause)


def read_catalog(
    spark: SparkSession, base_url: str, endpoint: str, source: type[DataSource] = TimingCatalogDataSource
) -> DataFrame:
    """One catalog endpoint as a DataFrame; a ``where`` on it goes into the requests.

    Switches on Spark's filter pushdown for Python sources in the session.
    """
    ship_package(spark)
    spark.conf.set(FILTER_PUSHDOWN, "true")
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).option("endpoint", endpoint).option("base_url", base_url)
    return reader.option("parallelism", spark.sparkContext.defaultParallelism).load()
