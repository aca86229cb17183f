"""Tests comparing the freshness gate replay with hand-computed results and a reference loop."""

import random
from datetime import timedelta

from chargeatlas import schemas
from chargeatlas.plans.gate import replay_gate
from tests.support import assert_rows, at, make_df, collect_rows


def make_polls_df(spark, rows):
    def make_response(updated_at):
        return (
            f'{{"last_updated": "{updated_at.isoformat()}"}}'
            if updated_at
            else '{"error": "busy"}'
        )

    polls = [
        (poll_id, polled_at, make_response(updated_at))
        for poll_id, polled_at, updated_at, *_ in rows
    ]
    return make_df(spark, schemas.FEED_POLLS, polls)


def test_replay_matches_expected_decisions(spark):
    expected = [
        (1, at(1), None, None, "error"),
        (2, at(2), at(1), None, "load"),
        (3, at(3), at(2), at(2), "skip"),
        # A late-arriving update that is newer than the last load.
        (4, at(4), at(2, 1), at(2), "load"),
        (5, at(5), at(3), at(4), "skip"),
        # Ties on polled_at sort by ascending poll_id; a future last_updated always triggers a load.
        (6, at(6), at(9), at(4), "load"),
        (7, at(6), at(9), at(6), "load"),
        (8, at(7), None, at(6), "error"),
        (0, at(8), at(6), at(6), "skip"),
    ]
    assert_rows(replay_gate(make_polls_df(spark, expected)), expected)


def test_replay_handles_late_and_duplicate_updates(spark):
    rng = random.Random(1)
    expected = []
    loaded_at = None
    updated_at = at(1)
    for poll_id in range(600):
        polled_at = at(2) + timedelta(hours=poll_id // 2 * 7)
        if rng.random() < 0.6:
            updated_at = polled_at - timedelta(hours=rng.randrange(-2, 40))
        reported_update = updated_at if rng.random() < 0.9 else None
        should_load = reported_update and (
            loaded_at is None or reported_update > loaded_at
        )
        decision = "load" if should_load else "skip" if reported_update else "error"
        expected.append((poll_id, polled_at, reported_update, loaded_at, decision))
        loaded_at = polled_at if should_load else loaded_at
    assert_rows(replay_gate(make_polls_df(spark, expected)), expected)


def test_unchanged_source_loads_once_over_long_poll_history(spark):
    polls = spark.range(100_000).selectExpr(
        "id AS poll_id",
        "timestamp(1700000000 + 60 * id) AS polled_at",
        """'{"last_updated": "2020-01-01T00:00:00Z"}' AS json_text""",
    )
    decision_counts = replay_gate(polls).groupBy("decision").count()
    assert collect_rows(decision_counts) == [("load", 1), ("skip", 99_999)]
