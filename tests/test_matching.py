"""Submissions and documents paired over several runs.  All rows are made up here."""

from __future__ import annotations

import datetime as dt

from panelcraft.schemas import RESPONSE_DOCS, RESPONSES
from panelcraft.session import new_work_dir
from panelcraft.streaming import matching

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DAY, TICK = dt.timedelta(days=1), dt.timedelta(microseconds=1)


def submission(panelist, at, loaded=None, block="v1"):
    return (panelist, 1, block, "complete", 1, 1, 1, 1.0, None, at, loaded or at)


def document(name, panelist, at, block="v1"):
    return ((name,), panelist, 1, block, None, None if at is None else (None, None, at))


def test_pairs_survive_restarts_and_late_rows(spark):
    root = new_work_dir(spark, "match")
    at = START + 100 * DAY
    rounds = [
        ([submission(1, at), submission(1, at), submission(2, at), submission(None, at)],
         [document("edge", 1, at - 90 * DAY), document("beyond", 1, at - 90 * DAY - TICK), document("unknown", None, at), document("untimed", 1, None)]),
        ([], [document("after", 1, at + 90 * DAY), document("too late", 1, at + 90 * DAY + TICK), document("other", 1, at, "v2")]),
        # Loaded 60 days after it was made, when the feeds are already further on.
        ([submission(3, at + 400 * DAY), submission(4, at + 340 * DAY, at + 400 * DAY)], [document("late", 4, at + 340 * DAY)]),
        ([submission(1, at)], [document("edge", 1, at - 90 * DAY)]),
    ]
    seen = []
    for submissions, documents in rounds:
        spark.createDataFrame(submissions, RESPONSES).write.mode("append").parquet(f"{root}/responses")
        spark.createDataFrame(documents, RESPONSE_DOCS).write.mode("append").parquet(f"{root}/documents")
        found = matching.maintain_matches(spark, f"{root}/responses", f"{root}/documents", f"{root}/table", f"{root}/checkpoint", state_partitions=2)
        seen.append(sorted((row.document_id, row.PanelistId) for row in found.collect()))
    assert seen == [[("edge", 1)], [("after", 1), ("edge", 1)], [("after", 1), ("edge", 1), ("late", 4)], [("after", 1), ("edge", 1), ("late", 4)]]
