"""Join helpers: scalar attachment and the size-checked broadcast."""

import pytest
from pyspark.sql import functions as F

from funnelcraft.functions.joins import bounded_broadcast, with_scalars


def test_with_scalars_attaches_aggregates(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, tag string")
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top"))
    tags = rows.agg(F.count("tag").alias("tagged"))
    out = with_scalars(rows, totals, tags).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, "a", 3, 3, 2), (2, None, 3, 3, 2), (3, "c", 3, 3, 2)]
    # no join is planned for the attachment
    plan = with_scalars(rows, totals)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_with_scalars_empty_and_multi_row(spark):
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    empty = spark.createDataFrame([], "v int")
    assert [tuple(r) for r in with_scalars(rows, empty).orderBy("id").collect()] == [(1, None), (2, None)]
    two = spark.createDataFrame([(1,), (2,)], "v int")
    with pytest.raises(Exception):
        with_scalars(rows, two).collect()


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(5)
    big = spark.range(50)
    hinted = small.join(bounded_broadcast(small.withColumnRenamed("id", "k"), 10), F.col("id") == F.col("k"))
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    assert bounded_broadcast(big, 10) is big
