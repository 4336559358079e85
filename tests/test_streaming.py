"""The response-feed streams: late rows, exact resends, and a restart from saved
progress with more data landed in between."""

from __future__ import annotations

import datetime as dt

from compare import as_bag
from panelcraft.operators.dedup import latest_per_key, split_keyed
from panelcraft.schemas import RESPONSES
from panelcraft.session import list_folders, new_work_dir
from panelcraft.streaming import responses as feed


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


# Made-up responses: (PanelistId, ProjectId, Block, Status, Answers, Score, Q1, Q2, Comment,
# SubmittedAt, LoadedAt), in three arrival slices.
FIRST = [
    (1, 1, "v1", "partial", 3, 10, 1, 0.5, None, ts(1), ts(1, 1)),
    (1, 1, "v1", "partial", 3, 10, 1, 0.5, None, ts(1), ts(1, 1)),
    (2, 1, "v2", "complete", 9, 50, 5, 1.0, "ok", ts(2), ts(2, 2)),
    (None, 1, "v1", "complete", 1, 1, 1, 1.0, None, ts(2), ts(2, 3)),
]
SECOND = [
    (1, 1, "v1", "complete", 8, 70, 4, 2.5, "late", ts(3), ts(40)),
    (2, None, "v3", "speeder", 1, 0, 1, None, "", ts(5), ts(41)),
]
THIRD = [
    (1, 1, "v1", "screened", 1, 5, 2, 0.1, "older submission loaded last", ts(2), ts(70)),
    (2, 1, "v2", "complete", 9, 50, 5, 1.0, "ok", ts(2), ts(2, 2)),
]


def land(spark, landing, rows):
    spark.createDataFrame(rows, RESPONSES).repartition(1).write.mode("append").parquet(landing)


def test_latest_survives_restart_and_late_rows(spark):
    root = new_work_dir(spark, "stream")
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    land(spark, landing, FIRST)
    land(spark, landing, SECOND)
    first = feed.maintain_latest(spark, landing, table, checkpoint)
    assert {(r.PanelistId, r.ProjectId, r.Block): r.Score for r in first.collect()} == {(1, 1, "v1"): 70,
                                                                                        (2, 1, "v2"): 50}
    land(spark, landing, THIRD)
    final = feed.maintain_latest(spark, landing, table, checkpoint)
    everything = spark.createDataFrame(FIRST + SECOND + THIRD, RESPONSES)
    keyed, _ = split_keyed(everything, ["PanelistId", "ProjectId"])
    expected = latest_per_key(keyed, ["PanelistId", "ProjectId", "Block"], ["SubmittedAt", "LoadedAt"])
    assert as_bag(final.collect()) == as_bag(expected.collect())
    # The written state alone holds one row per key, and a run without news leaves it alone.
    states = list_folders(spark, f"{table}/state")
    last = max(states, key=lambda name: int(name.split("-")[0]))
    assert len(states) == 2
    assert as_bag(spark.read.parquet(f"{table}/state/{last}").collect()) == as_bag(expected.collect())
    again = feed.maintain_latest(spark, landing, table, checkpoint)
    assert as_bag(again.collect()) == as_bag(expected.collect())
    assert list_folders(spark, f"{table}/state") == states


def test_block_counts_count_resends_once(spark):
    root = new_work_dir(spark, "stream")
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    land(spark, landing, FIRST)
    feed.maintain_block_counts(spark, landing, table, checkpoint)
    land(spark, landing, SECOND)
    land(spark, landing, THIRD)
    counts = feed.maintain_block_counts(spark, landing, table, checkpoint)
    got = {(r.ProjectId, r.Block, r.day.isoformat()): r.submissions for r in counts.collect()}
    assert got == {
        (1, "v1", "2024-01-02"): 1,
        (1, "v2", "2024-01-03"): 1,
        (1, "v1", "2024-01-03"): 2,
        (1, "v1", "2024-01-04"): 1,
        (None, "v3", "2024-01-06"): 1,
    }


def test_an_empty_feed_gives_an_empty_state(spark):
    root = new_work_dir(spark, "stream")
    landing = f"{root}/landing"
    spark.createDataFrame([], RESPONSES).write.parquet(landing)
    state = feed.maintain_latest(spark, landing, f"{root}/table", f"{root}/checkpoint")
    assert state.count() == 0
    assert state.schema == RESPONSES


def test_rows_differing_in_microseconds_both_count(spark):
    root = new_work_dir(spark, "stream")
    landing = f"{root}/landing"
    at = dt.datetime(2024, 3, 1, 12, 0, 0, 1)
    rows = [
        (1, 1, "v1", "complete", 1, 1, 1, 1.0, "x", at, at),
        (1, 1, "v1", "complete", 1, 1, 1, 1.0, "x", at + dt.timedelta(microseconds=1), at),
        (1, 1, "v1", "complete", 1, 1, 1, 1.0, "x", at, at),
    ]
    land(spark, landing, rows)
    counts = feed.maintain_block_counts(spark, landing, f"{root}/table", f"{root}/checkpoint")
    assert [r.submissions for r in counts.collect()] == [2]


def test_state_partitions_apply_to_the_query_only(spark):
    root = new_work_dir(spark, "stream")
    landing = f"{root}/landing"
    land(spark, landing, FIRST)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    state = feed.maintain_latest(spark, landing, f"{root}/table", f"{root}/checkpoint", state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert state.count() == 2


def test_an_arrival_month_in_many_files_counts_in_full(spark):
    root = new_work_dir(spark, "stream")
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    # Made-up rows, loaded over 40 days in no order of the files, each one sent twice.
    rows = [(i, 1, "v1", "complete", 1, i % 7, 1, 1.0, None, ts(i % 5), ts(6 + i * 17 % 40)) for i in range(480)]
    spark.createDataFrame(rows, RESPONSES).repartition(48, "PanelistId").write.mode("append").parquet(landing)
    feed.maintain_block_counts(spark, landing, table, checkpoint)
    spark.createDataFrame(rows[::-1], RESPONSES).repartition(20, "LoadedAt").write.mode("append").parquet(landing)
    counts = feed.maintain_block_counts(spark, landing, table, checkpoint)
    assert sorted(r.submissions for r in counts.collect()) == [96] * 5


def test_few_changes_do_not_copy_the_state(spark):
    root = new_work_dir(spark, "stream")
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    rows = [(i, 1, "v1", "complete", 1, 0, 1, 1.0, None, ts(1), ts(2)) for i in range(100)]
    land(spark, landing, rows)
    feed.maintain_latest(spark, landing, table, checkpoint)
    for turn, states in ((1, 1), (2, 1), (3, 2)):
        land(spark, landing, [(i, 1, "v1", "complete", 1, turn, 1, 1.0, None, ts(1 + turn), ts(2 + turn)) for i in range(5 * turn)])
        state = feed.maintain_latest(spark, landing, table, checkpoint)
        assert len(list_folders(spark, f"{table}/state")) == states
        assert state.count() == 100 and state.where(f"Score = {turn}").count() == 5 * turn
