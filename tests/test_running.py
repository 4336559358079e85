"""Running totals across ranges against plain loops."""

from __future__ import annotations

import random

from panelcraft.operators.running import running_totals
from panelcraft.session import ensure_checkpoint_dir
from pyspark.sql import functions as F


def test_totals_go_on_across_ranges(spark):
    ensure_checkpoint_dir(spark)
    rng = random.Random(1)
    # Most rows belong to one group, which therefore spans several ranges.
    rows = [(rng.choice(["a", "a", "a", "a", "b", None]), i, rng.randrange(100)) for i in range(3000)]
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "g string, at int, v int").repartition(5)
    found = running_totals(shuffled, ["at"], {"so_far": F.col("v").cast("long"), "n": F.lit(1)}, by=["g"]).collect()
    totals, expected = {}, {}
    for g, at, v in rows:
        s, n = totals.get(g, (0, 0))
        totals[g] = expected[at] = (s + v, n + 1)
    assert {row.at: (row.so_far, row.n) for row in found} == expected

    everything = running_totals(shuffled, ["at"], {"n": F.lit(1)}).collect()
    assert {row.at: row.n for row in everything} == {i: i + 1 for i in range(3000)}


def test_no_rows(spark):
    ensure_checkpoint_dir(spark)
    empty = spark.createDataFrame([], "at int")
    assert running_totals(empty, ["at"], {"n": F.lit(1)}).collect() == []
