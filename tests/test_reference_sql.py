"""Every table job equals its reference SQL (run by DuckDB) as a bag."""

import pytest

from regledger.plans import jobs
from regledger.plans.reference_sql import BY_JOB
from regledger.testing import bag_difference, duckdb_bag, spark_bag

# jobs whose added rows get ids the reference SQL leaves open
WITHOUT_ID = {"apply_snapshot", "assign_ids", "insert_changed", "insert_new"}


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_equals_reference_sql(spark, sf001, name):
    drop = ("id",) if name in WITHOUT_ID else ()
    cols, expected = duckdb_bag(BY_JOB[name], sf001, drop)
    df = getattr(jobs, name)(spark, sf001)
    assert [c for c in df.columns if c not in drop] == cols
    only_job, only_sql = bag_difference(spark_bag(df, drop), expected)
    assert not only_job and not only_sql, (only_job, only_sql)


@pytest.mark.parametrize("name", ["apply_snapshot", "insert_changed", "insert_new"])
def test_new_ids_are_distinct_and_above_existing(spark, sf001, name):
    from pyspark.sql import functions as F

    h = spark.read.parquet(f"{sf001}/history_import.parquet")
    top = h.agg(F.max("id")).first()[0]
    out = getattr(jobs, name)(spark, sf001)
    old = out.join(h.select("id"), "id", "left_semi")
    new = out.join(h.select("id"), "id", "left_anti")
    assert old.count() == h.count()
    assert new.where(F.col("id") <= top).count() == 0
    assert new.select("id").distinct().count() == new.count()
