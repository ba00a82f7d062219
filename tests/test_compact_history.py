"""The compacted alert history: equal to SQL, and every retrieval comes back from it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hazard_supply.operators import history
from hazard_supply.plans import jobs
from hazard_supply.plans.history import COMPACT_ALERT_HISTORY_SQL
from hazard_supply.schemas import ALERT_COLUMNS, ALERTS
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_tables_match_sql(spark, scratch, scale):
    tables = os.path.join(data_root(), scale)
    assert assert_same(jobs.compact_alert_history(spark, tables, scratch), tables, COMPACT_ALERT_HISTORY_SQL) > 0


def test_every_retrieval_comes_back(spark):
    """Made-up alerts over four retrievals: one stays, one pauses, one changes, one has null times."""
    at = [dt.datetime(2026, 8, 1, hour) for hour in (1, 2, 5, 9)]

    def row(name, i, severity="Minor", end=at[3]):
        return name, "48201", "Frost", severity, 1, "Likely", "Future", "Bay", None, end, at[i], name

    rows = [row("stays", i) for i in range(4)] + [row("pauses", i) for i in (0, 1, 1, 3)] + [row("changes", 1), row("changes", 2, "Severe"), row("open", 2, end=None)]
    alerts = spark.createDataFrame(rows, ALERTS)
    compacted = history.compact_history(alerts)
    runs = sorted((r["alert_id"], r["first_retrieved"], r["last_retrieved"], r["retrievals"]) for r in compacted.collect())
    assert runs == [("changes", at[1], at[1], 1), ("changes", at[2], at[2], 1), ("open", at[2], at[2], 1),
                    ("pauses", at[0], at[1], 2), ("pauses", at[3], at[3], 1), ("stays", at[0], at[3], 4)]
    for instant in at:
        restored = history.restore_retrieval(compacted, F.lit(instant)).collect()
        want = alerts.where(F.col("retrieved_at") == F.lit(instant)).select(ALERT_COLUMNS).distinct().collect()
        assert sorted(map(str, restored)) == sorted(map(str, want))
    assert history.compact_history(alerts.limit(0)).count() == 0


def test_rows_are_shuffled_once_and_no_sets_are_collected(spark, sf_small):
    alerts = spark.read.parquet(os.path.join(sf_small, "alert_areas.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = history.compact_history(alerts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(alert_id" in plan and "hashpartitioning(retrieved_at" not in plan and "ObjectHashAggregate" not in plan
