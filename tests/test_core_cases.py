"""Core cases of gating, counting, percentages and replicate statistics, with hand-written expectations."""

import math

from pyspark.sql import DataFrame

from platelens.operators import gating, wells
from platelens.operators.wells import densify, percent_positive
from tests.helpers import cells, link, one_well


def positives(spark, values, thresholds, channels=("oct4", "sox17")):
    job_files, stored = link(spark, thresholds, tuple(c.upper() for c in channels))
    gated = gating.gate_by_experiment(job_files, stored, one_well(spark, values, channels))
    return sorted(r.line_no - 1 for r in gated.where("is_positive").collect())


def test_gate_two_channels(spark):
    assert positives(spark, [(2.7, 2.9), (3.5, 3.4), (2.5, 2.7)], "2.5;2.8") == [1, 2]


def test_gate_three_channels_inclusive(spark):
    values = [(2.7, 2.9, 3.1), (3.5, 3.4, 3.0), (2.5, 3.0, 2.3)]
    assert positives(spark, values, "2.51;2.9;3.01", ("oct4", "sox17", "third")) == [1]


def test_gate_nothing_passes(spark):
    assert positives(spark, [(2.7,), (3.5,), (2.5,)], "4", ("oct4",)) == []


def counts(spark, wells_list) -> dict:
    rows = [(1, i + 2, w, 1, i + 1, 1.0) for i, w in enumerate(wells_list)]
    grid = wells.dense_grid(cells(spark, rows, ("oct4",)))
    assert isinstance(grid, DataFrame)
    return {(r.plate_row, r.plate_col): r.n_cells for r in grid.collect()}


def test_counts_are_integers(spark):
    grid = counts(spark, ["B02", "B02", "B02", "C02", "C02"])
    assert grid == {("B", "02"): 3, ("C", "02"): 2}
    assert all(isinstance(v, int) for v in grid.values())


def test_counts_fill_gaps_with_zero(spark):
    assert counts(spark, ["B02", "C03"]) == {("B", "02"): 1, ("B", "03"): 0, ("C", "02"): 0, ("C", "03"): 1}


def test_percentage_values_and_zero_total(spark):
    totals = spark.createDataFrame([(1, "A", "1", 11), (1, "A", "2", 400), (1, "B", "1", 100), (1, "B", "2", 0)],
                                   "link_id long, plate_row string, plate_col string, n_cells long")
    pos = spark.createDataFrame([(1, "A", "1", 7), (1, "A", "2", 300), (1, "B", "1", 0), (1, "B", "2", 0)],
                                "link_id long, plate_row string, plate_col string, n_positive long")
    got = {(r.plate_row, r.plate_col): r.pct_positive for r in percent_positive(totals, pos).collect()}
    assert math.isclose(got[("A", "1")], 7 / 11 * 100)
    assert got[("A", "2")] == 75.0
    assert got[("B", "1")] == 0.0 and got[("B", "2")] == 0.0


def summary(spark, values, wells_list, thresholds):
    rows = [(1, i + 2, w, 1, i + 1, float(v)) for i, (v, w) in enumerate(zip(values, wells_list))]
    job_files, stored = link(spark, thresholds, ("OCT4",))
    return {(r.plate_row, r.plate_col): (r.n_cells, r.n_positive, r.pct_positive)
            for r in gating.well_summary(job_files, stored, cells(spark, rows, ("oct4",))).collect()}


def test_whole_pipeline(spark):
    got = summary(spark, [0, 2, 2], ["B02"] * 3, "1")
    n, p, pct = got[("B", "02")]
    assert (n, p) == (3, 2) and math.isclose(pct, 2 / 3 * 100)


def test_grid_kept_when_all_cells_fail(spark):
    got = summary(spark, [0, 0, 0, 0], ["B02", "C02", "B03", "C03"], "1")
    assert set(got) == {("B", "02"), ("C", "02"), ("B", "03"), ("C", "03")}
    assert all(v == (1, 0, 0.0) for v in got.values())


def test_densify_keeps_keys_apart(spark):
    per_well = spark.createDataFrame([(1, "A1", 2), (2, "B3", 5)], "k long, well string, n long")
    got = {(r.k, r.plate_row, r.plate_col): r.n for r in densify(per_well, ["k"], ["n"]).collect()}
    assert got == {(1, "A", "1"): 2, (2, "B", "3"): 5}
