"""The stored catalog after many download runs, against a plain replay of the same answers."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitlane.operators.catalog_sync import sync_catalog
from pitlane.plans.ingest import sync_catalog as sync_job
from pitlane.sources.chunk_store import ChunkStore
from pitlane.sources.tables import Tables


def plain_replay(replies: list) -> list[str]:
    """Run after run, meeting after meeting, with numbers kept as text."""
    stored: dict[int, tuple[int, list[tuple[str, dict]]]] = {}
    for run in sorted({r["run_number"] for r in replies}):
        answers = {r["request"]: r for r in sorted(replies, key=lambda r: r["reply_id"]) if r["run_number"] == run}

        def records(request: str) -> list[dict] | None:
            answer = answers.get(request)
            return json.loads(answer["body"], parse_float=str, parse_int=str) if answer and answer["status_code"] == 200 else None

        for request in [r for r in answers if r.startswith("meetings?")]:
            meetings = records(request)
            if not meetings or len(meetings) != 1:
                continue
            key = int(meetings[0]["meeting_key"])
            races = records(f"sessions?meeting_key={key}&session_name=Race")
            if not races:
                continue
            race = min(races, key=lambda s: (datetime.fromisoformat(s["date_start"]), int(s["session_key"])))
            drivers = records(f"drivers?session_key={race['session_key']}")
            if drivers is not None:
                stored[key] = run, [("meeting", meetings[0]), ("session", race), *(("driver", d) for d in drivers)]
    return sorted(str((k, kind, run, sorted(r.items()))) for k, (run, all_) in stored.items() for kind, r in all_)


def as_text(df) -> list[str]:
    return sorted(str((r["meeting_key"], r["kind"], r["run_number"], [tuple(f) for f in r["fields"]])) for r in df.collect())


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_catalog_is_as_last_downloaded(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = as_text(sync_job(spark, data_dir))
    assert got and got == plain_replay(Tables(spark, data_dir).catalog_replies.collect())


def test_runs_one_by_one_end_the_same(spark, sf_small, scratch_dir):
    replies = Tables(spark, sf_small).catalog_replies
    store = ChunkStore(spark, scratch_dir)
    for run in [1, 2, 3, 4, 5, 6, 2]:
        got = sync_catalog(store, replies.where(F.col("run_number") == run))
    assert as_text(got) == as_text(sync_job(spark, sf_small))
