"""Rounds of requests against scripted services (no network; records are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

import pytest
from pyspark.sql import functions as F

from pitlane.sources.remote import (
    AnswerLog,
    DownloadStopped,
    HttpTransport,
    RemoteSampleSource,
    TimingCatalogDataSource,
    failures,
    http_get,
    read_catalog,
    request_url,
    session_samples,
    settle,
    settle_over_runs,
)


def no_wait(seconds):
    return None


class Scripted:
    """Answers each request with its statuses in turn, the last one from then on."""

    def __init__(self, spark, statuses, body="[]"):
        self.spark, self.statuses, self.body, self.rounds = spark, statuses, body, []

    def send(self, requests):
        asked = sorted(r["request"] for r in requests.collect())
        self.rounds.append(asked)
        before = [sum(r in done for done in self.rounds[:-1]) for r in asked]
        status = [self.statuses[r][min(n, len(self.statuses[r]) - 1)] for r, n in zip(asked, before, strict=True)]
        rows = [(r, s, self.body if s == 200 else "") for r, s in zip(asked, status, strict=True)]
        return self.spark.createDataFrame(rows, "request string, status int, body string")


def ask(spark, statuses):
    service, waits = Scripted(spark, statuses), []
    requests = spark.createDataFrame([(r,) for r in statuses for _ in range(2)], "request string")
    answers = settle(service, requests, waits.append)
    return {r["request"]: r["status"] for r in answers.collect()}, waits, service.rounds, failures(answers)


def test_only_refused_requests_are_asked_again(spark):
    got, waits, rounds, error = ask(spark, {"a": [200], "b": [429, 429, 200], "c": [404]})
    assert got == {"a": 200, "b": 200, "c": 404}
    assert waits == [1.0, 2.0] and rounds == [["a", "b", "c"], ["b"], ["b"]]
    assert error is None


def test_a_failure_ends_the_run_after_the_wait(spark):
    got, waits, rounds, error = ask(spark, {"a": [200], "b": [429, 200], "d": [500, 200]})
    assert got == {"a": 200, "b": 429, "d": 500} and waits == [1.0] and len(rounds) == 1
    assert error == "2 requests unfinished, first b: 429"


def test_seven_refusals_end_a_request(spark):
    got, waits, rounds, error = ask(spark, {"a": [429], "b": [200]})
    assert got == {"a": 429, "b": 200} and len(rounds) == 7 and error is not None
    assert waits == [1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0]


def test_later_runs_ask_for_the_rest(spark, scratch_dir):
    service = Scripted(spark, {"a": [None, 200], "b": [200], "c": [503], "d": [404]})
    requests = spark.createDataFrame([(r,) for r in "abcd"], "request string")
    answers = settle_over_runs(service, requests, no_wait, AnswerLog(spark, scratch_dir))
    assert {r["request"]: r["reason"] for r in answers.collect()} == {"a": None, "b": None, "c": "503", "d": None}
    # The first run asks for all, the second for two; three runs in a row then settle nothing.
    assert service.rounds == [list("abcd"), ["a", "c"], ["c"], ["c"], ["c"]]
    again = Scripted(spark, {"c": [200]})
    answers = settle_over_runs(again, requests, no_wait, AnswerLog(spark, scratch_dir))
    assert again.rounds == [["c"]] and answers.where("not settled").count() == 0


def test_a_cut_off_body_does_not_settle_a_request(spark):
    service = Scripted(spark, {"a": [200]}, '[{"speed": 1')
    answers = settle(service, spark.createDataFrame([("a",)], "request string"), no_wait)
    assert [(r["settled"], r["reason"]) for r in answers.collect()] == [(False, "cut off")]


class Minute:
    """A service that allows ten requests a minute, on a clock that only waiting moves (both kept in files)."""

    def __init__(self, folder):
        self.clock, self.log = f"{folder}/clock", f"{folder}/log"

    def now(self):
        with open(self.clock, "a+") as f:
            f.seek(0)
            return sum(map(float, f.read().split()))

    def sleep(self, seconds):
        with open(self.clock, "a") as f:
            f.write(f"{seconds}\n")

    def get(self, url):
        now = self.now()
        with open(self.log, "a+") as f:
            f.seek(0)
            sent = [line.split() for line in f.read().splitlines()]
            allowed = sum(s == "200" and now - float(t) < 60 for t, s in sent) < 10
            f.write(f"{now} {200 if allowed else 429}\n")
        return (200, "[]") if allowed else (429, None)


def test_a_rate_limited_service_is_left_alone(spark, scratch_dir):
    service = Minute(scratch_dir)
    requests = spark.createDataFrame([(f"r{i}",) for i in range(25)], "request string")
    answers = settle(HttpTransport("https://service.invalid", 2, service.get, service.sleep), requests, service.sleep)
    assert answers.where("settled").count() == 25
    with open(service.log) as f:
        statuses = [line.split()[1] for line in f]
    # Two tasks may each be refused once a round, and wait twice as long each time.
    assert statuses.count("200") == 25 and statuses.count("429") <= 24


def dropping_get(url):
    """Loses the connection for the third of five chunks."""
    if "13%3A27" in url.partition("%3C")[0]:
        return None, None
    return 200, json.dumps(RECORDS)


def test_a_dropped_connection_leaves_the_other_chunks_stored(spark):
    transport = HttpTransport("https://service.invalid", 5, dropping_get, no_wait)
    source, tasks = RemoteSampleSource(transport, sleep=no_wait), chunk_tasks(spark, 5)
    stored = set()
    for _ in range(9):
        fetched = source.fetch(tasks.where(~F.col("chunk_number").isin(list(stored))))
        stored |= {r["chunk_number"] for r in fetched.finished.collect()}
        assert "dropped" in fetched.error and fetched.missing.count() == 5 - len(stored)
        if len(stored) == 4:
            break
    assert stored == {0, 1, 3, 4}


def test_connection_errors_are_answers():
    assert http_get("http://127.0.0.1:9/") == (None, None)


class MadeUpCatalog(TimingCatalogDataSource):
    """Two meetings for each asked year, the second in another country."""

    @staticmethod
    def get(url):
        asked = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        if set(asked) != {"year", "country_name"}:
            return 400, None
        year = int(asked["year"])
        names = [asked["country_name"], "Elsewhere"]
        return 200, json.dumps([{"meeting_key": 10 * year + i, "year": year, "country_name": c} for i, c in enumerate(names)])

    @staticmethod
    def sleep(seconds):
        return None


def test_conditions_reach_the_catalog_requests(spark):
    meetings = read_catalog(spark, "https://service.invalid", "meetings", MadeUpCatalog)
    wanted = meetings.where(F.col("year").isin(2024, 2025) & (F.col("country_name") == "A & B"))
    assert wanted.rdd.getNumPartitions() == 2
    assert sorted(r["meeting_key"] for r in wanted.collect()) == [20240, 20250]


def test_urls_parse_back_to_the_request():
    url = request_url("https://service.invalid/v1/", "car_data?session_key=1&date>=2025-07-20T13:01:42+00:00&name=A & B")
    parts = urllib.parse.urlsplit(url)
    assert parts.path == "/v1/car_data"
    assert urllib.parse.parse_qsl(parts.query) == [
        ("session_key", "1"), ("date>", "2025-07-20T13:01:42+00:00"), ("name", "A & B"),
    ]


def chunk_tasks(spark, n):
    start, width = dt.datetime(2025, 7, 20, 13, 7), dt.timedelta(minutes=10)
    rows = [(9018, 1, k, start + k * width, start + (k + 1) * width) for k in range(n)]
    return spark.createDataFrame(
        rows, "session_key long, driver_number long, chunk_number long, chunk_start timestamp, chunk_end timestamp"
    )


RECORDS = [
    {"date": "2025-07-20T13:06:59.999999+00:00", "speed": 1},
    {"date": "2025-07-20T13:07:00+00:00", "speed": 257.5, "tyre.temp": 'hot "5', "drs": None, "lap": 100},
    {"date": "2025-07-20T15:16:59+02:00", "speed": 3},
    {"date": "2025-07-20T13:17:00+00:00", "speed": 4},
]


#: Numbers spelled as no JSON writer would spell them.
RECORDS_TEXT = json.dumps(RECORDS).replace("257.5", "257.50").replace(": 100", ": 1e2")


def scripted_get(url):
    return 200, RECORDS_TEXT


def test_records_are_kept_as_sent(spark):
    transport = HttpTransport("https://service.invalid", 2, scripted_get, no_wait)
    fetched = RemoteSampleSource(transport, whole=True, sleep=no_wait).fetch(chunk_tasks(spark, 5))
    assert fetched.finished.count() == 5 and fetched.error is None
    first = [r for r in fetched.rows.collect() if r["chunk_number"] == 0]
    values = sorted([tuple(f) for f in r["fields"]] for r in first)
    assert values == [
        [("date", "2025-07-20T13:07:00+00:00"), ("drs", None), ("lap", "1e2"), ("speed", "257.50"), ("tyre.temp", 'hot "5')],
        [("date", "2025-07-20T15:16:59+02:00"), ("speed", "3")],
    ]
    channels = RemoteSampleSource(transport, sleep=no_wait).fetch(chunk_tasks(spark, 1)).rows.collect()
    assert sorted((r["speed"] is None, r["speed"]) for r in channels) == [(False, 3), (True, None)]


def test_whole_sessions(spark):
    request = "car_data?session_key=9018&driver_number=1"
    roster = spark.createDataFrame([(9018, 1)], "session_key long, driver_number long")
    got = session_samples(Scripted(spark, {request: [200]}, json.dumps(RECORDS)), roster, no_wait)
    assert got.count() == len(RECORDS)
    with pytest.raises(DownloadStopped):
        session_samples(Scripted(spark, {request: [404]}), roster, no_wait)
