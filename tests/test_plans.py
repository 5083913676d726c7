"""Plan properties: one scan of the cell table, no Python stages, and filters reaching the scan."""

import re

from platelens import run
from platelens.functions.joins import materialize


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def cell_scans(plan: str) -> int:
    return len(re.findall(r"cell_data\.parquet", plan))


def test_well_summary_reads_cells_without_python(spark, data_root):
    plan = executed_plan(run.well_summary(spark, str(data_root / "sf0.001")))
    assert cell_scans(plan) == 1
    assert not re.search("EvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_threshold_gate_pushes_filters_to_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = run.threshold_gate(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(nanog,500.0)" in plan and "GreaterThanOrEqual(ki67,1000.0)" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = executed_plan(run.well_counts(spark, str(data_root / "sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan) or re.search(r"ReadSchema: (struct<[^\]]*?>)", plan)
    assert schema and "dapi" not in schema.group(1) and "line_no" in schema.group(1)
