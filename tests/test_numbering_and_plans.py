"""Dense numbering on the distributed path, and the shape of the main plans."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from meshcast.operators.numbering import dense_number, rank_within
from meshcast.operators import forecast, landing as lops
from meshcast.plans import forecast_state
from meshcast.sources.tables import landing_files


def test_range_path_equals_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(10 ** 9), rng.choice("abc")) for _ in range(5000)]
    df = spark.createDataFrame(sorted(set(rows)), "k long, g string")
    got = dense_number(df, ["k", "g"], "id", start=10, partitions=7)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("k", "g")) + 9)
    assert sorted(got.collect()) == sorted(want.select("k", "g", F.col("id").cast("long")).collect())


def test_rank_within_groups_with_a_hot_group(spark):
    # One group holds most rows; ranks must still run 1..n inside each group.
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, k long")
    ranked = {(r.g, r.k): r.n for r in rank_within(df, ["g"], ["k"], "n").collect()}
    assert all(ranked[("hot", i)] == i + 1 for i in range(3000))
    assert all(ranked[("cold", i)] == i + 1 for i in range(10))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_state_plan_stays_in_the_jvm(spark):
    landing = landing_files(spark, data_dir("sf0.001"))
    files = lops.accepted_files(landing)
    routed = plan_of(forecast.route_measures(lops.cells(landing, files)))
    # Winners come from a hash aggregate; the per-file table is the broadcast side, never the features.
    assert "HashAggregate" in routed and "SortAggregate" not in routed
    assert "BroadcastHashJoin" in routed and "BroadcastExchange" in routed
    scan_under_broadcast = routed.split("BroadcastExchange", 1)[1].split("\n")[1]
    assert "features" not in scan_under_broadcast
    final = plan_of(forecast_state.latest_forecast_per_point_day(spark, data_dir("sf0.001")))
    for plan in (routed, final):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
