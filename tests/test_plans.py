"""Physical plans: dimension joins broadcast, date ranges reach the scan, no Python per row."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from petromart.jobs import analytics, reporting, steps
from petromart.jobs.common import fresh_warehouse
from petromart.operators.validation import classify_readings, latest_per_key, valid_readings


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_joins_broadcast_small_dimensions(spark, small):
    text = plan_text(reporting.vw_kpi_daily(spark, small))
    nodes = [line for line in text.splitlines() if line.startswith("(") and ") " in line]
    assert sum(1 for n in nodes if n.split(") ", 1)[1].startswith("BroadcastHashJoin")) == 3
    assert "SortMergeJoin" not in text


def test_load_plans_run_no_python_and_no_single_partition(spark, small):
    stg, da, dd = [fresh_warehouse(spark, small, "plan-test2").read(n)
                   for n in ("stg_production_hourly", "dim_asset", "dim_date")]
    plans = [
        plan_text(latest_per_key(valid_readings(classify_readings(stg, da, dd)), ["asset_id", "prod_dt"])),
        plan_text(steps.classify_downtime(spark, small)),
        plan_text(analytics.outage_chain_merge(spark, small)),
        plan_text(analytics.overlapping_incidents(spark, small)),
        plan_text(analytics.top_downtime_assets(spark, small)),
    ]
    for text in plans:
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "SinglePartition" not in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(analytics.water_cut_daily(spark, small))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("gas_mcf" not in line and "source_system" not in line for line in read_schema)


def test_refresh_of_touched_days_reads_only_their_incidents(spark, small):
    """A plain range on the start time reaches the Parquet scan."""
    from petromart.plans import kpi_refresh

    wh = fresh_warehouse(spark, small, "pushdown-test")
    plan = kpi_refresh.compute_kpi(wh, [20250901, 20250903])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(start_dt,2025-09-01" in plan and "LessThan(start_dt,2025-09-04" in plan


def test_a_hot_group_is_dealt_to_several_tasks(spark):
    """A group with almost all rows meets its one-row facts in many partitions, and no row is lost or repeated."""
    from petromart.operators.joins import join_group_facts

    rows = spark.range(4000).select(F.when(F.col("id") < 3900, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    sums = rows.groupBy("k").agg(F.sum("v").alias("total"))
    joined = join_group_facts(rows.repartition(4), sums.hint("merge"), "k", "v")
    spread = joined.where("k = 1").groupBy("v").count()
    assert joined.count() == 4000 and spread.where("count > 1").count() == 0
    keys = joined._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in keys and "_share" in keys


def test_broadcast_limit_sees_a_dimension_that_grew(spark, tmp_path):
    from petromart.operators.joins import fits_broadcast

    path = str(tmp_path / "dim")
    spark.range(10).write.parquet(path)
    assert fits_broadcast(spark.read.parquet(path), 50)
    spark.range(100).write.mode("append").parquet(path)
    assert not fits_broadcast(spark.read.parquet(path), 50)


def test_loads_parse_staging_once(spark, small, monkeypatch):
    """Rejects and valid rows are both read from the classified rows as stored, never from staging again."""
    from petromart.plans import etl

    wh = fresh_warehouse(spark, small, "one-parse-test")
    seen = []
    for name in ("production_reject_log", "downtime_reject_log", "valid_readings", "valid_incidents"):
        real = getattr(etl, name)
        monkeypatch.setattr(etl, name, lambda rows, real=real: seen.append(plan_text(rows)) or real(rows))
    etl.run_etl(wh)
    assert len(seen) == 4 and all("/frozen/" in text and "stg_" not in text and "regexp" not in text.lower() for text in seen)


def test_resends_are_brought_together_before_they_are_counted(spark, small):
    """Tasks that read staging hold none of its text in memory."""
    nodes = [line for line in plan_text(analytics.duplicate_resends(spark, small)).splitlines() if line.startswith("(")]
    kinds = [n.split(") ", 1)[1].split(" ")[0] for n in nodes]
    assert kinds.count("Exchange") == 1 and kinds.index("Exchange") < kinds.index("HashAggregate")
