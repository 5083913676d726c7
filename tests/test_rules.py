"""Edge rules of gating, thresholds, axes, rounding, labels, validation and quota."""

import math

import pytest
from pyspark.sql import functions as F

from platelens.operators import catalog, gating, layouts, profiles, quality, wells
from platelens.functions.columns import round_half_even
from tests.helpers import cells, link, one_well


def test_zero_thresholds_filter_nothing_even_negative(spark):
    data = one_well(spark, [(-1.0, 5.0)])
    jf, st = link(spark, "0;0")
    assert gating.gate_by_experiment(jf, st, data).first().is_positive
    jf, st = link(spark, "0;1")
    assert not gating.gate_by_experiment(jf, st, data).first().is_positive


def test_short_list_gates_leading_channels_and_long_list_is_dropped(spark):
    data = one_well(spark, [(1.0, 0.0)])
    jf, st = link(spark, "1")
    assert gating.gate_by_experiment(jf, st, data).first().is_positive
    jf, st = link(spark, "1;1;1")
    assert gating.gate_by_experiment(jf, st, data).count() == 0


def test_threshold_defaults_and_flags(spark):
    jf, st = link(spark, "2.5;abc")
    got = [(r.position, r.threshold, r.defaulted) for r in gating.resolve_thresholds(jf, st).orderBy("position").collect()]
    assert got == [(0, 2.5, False), (1, 0.0, True)]
    jf, st = link(spark, None)
    assert [r.threshold for r in gating.resolve_thresholds(jf, st).collect()] == [0.0, 0.0]


def test_null_and_nan_fail_an_active_gate(spark):
    data = cells(spark, [(1, 2, "A1", 1, 1, None, 5.0), (1, 3, "A1", 1, 2, float("nan"), 5.0)])
    jf, st = link(spark, "1;1")
    assert gating.gate_by_experiment(jf, st, data).where("is_positive").count() == 0


def test_axes_are_text(spark):
    data = cells(spark, [(1, i + 2, w, 1, 1, 1.0, 1.0) for i, w in enumerate(["B2", "B10", "B02"])])
    prof = wells.plate_profile(data).first()
    assert prof.plate_cols == ["02", "10", "2"] and prof.shape == "1x3"


def test_grid_is_observed_rows_times_columns(spark):
    data = cells(spark, [(1, 2, "B02", 1, 1, 1.0, 1.0), (1, 3, "D04", 1, 1, 1.0, 1.0)])
    assert wells.plate_profile(data).first().shape == "2x2"
    grid = {(r.plate_row, r.plate_col) for r in wells.dense_grid(data).collect()}
    assert grid == {("B", "02"), ("B", "04"), ("D", "02"), ("D", "04")}


def test_repeated_lines_count_once(spark):
    data = cells(spark, [(1, 2, "A1", 1, 1, 1.0, 1.0)] * 3 + [(1, 3, "A1", 1, 1, 1.0, 1.0)])
    assert wells.well_counts(data).first().n_cells == 2


def test_site_count_is_largest_site(spark):
    data = cells(spark, [(1, 2, "A1", 1, 1, 1.0, 1.0), (1, 3, "A1", 9, 1, 1.0, 1.0)])
    assert [r.site_count for r in wells.plate_profile(data).join(
        __import__("platelens.operators.cells", fromlist=["site_count"]).site_count(data), "file_id").collect()] == [9]


def test_histogram_maximum_in_last_bin_and_zero_channel(spark):
    data = cells(spark, [(1, 2, "A1", 1, 1, 10.0, 0.0), (1, 3, "A1", 1, 2, 5.0, 0.0), (1, 4, "A1", 1, 3, -1.0, 0.0)])
    got = {(r.channel, r.bin): r.n for r in profiles.channel_histogram(data).collect()}
    assert got == {("oct4", 399): 1, ("oct4", 200): 1, ("sox17", 0): 3}


def test_round_half_even_then_mask(spark):
    df = spark.createDataFrame([(6.25,), (0.04,)], "v double")
    got = [r.x for r in df.select(round_half_even(F.col("v"), 1).alias("x")).collect()]
    assert got == [6.2, 0.0]


def test_blank_labels_fall_back(spark):
    jf = spark.createDataFrame([(10, 100, 1)], "link_id long, job_id long, file_id long")
    jobs = spark.createDataFrame([(100, 7)], "job_id long, layout_id long")
    lay = spark.createDataFrame([(7, ["A", "ctrl"], ["01", "02"], ["", "", "", ""])],
                                "layout_id long, row_labels array<string>, col_labels array<string>, "
                                "well_labels array<string>")
    data = cells(spark, [(1, i + 2, w, 1, 1, 1.0, 1.0) for i, w in enumerate(["A01", "B02"])])
    got = {(r.plate_row, r.plate_col): r.well_label
           for r in layouts.resolve_labels(jf, jobs, lay, wells.plate_profile(data)).collect()}
    assert got[("B", "02")] == "ctrl_02" and got[("A", "01")] == "A_01"


def upload_frames(spark, lines, upload_id=1):
    # Made-up upload text for the test.
    ups = spark.createDataFrame([(upload_id, 1, 1, "f.csv")], "upload_id long, batch_id long, owner_id long, file_name string")
    rows = [(upload_id, i + 1, t, "\n") for i, t in enumerate(lines)]
    return ups, spark.createDataFrame(rows, "upload_id long, line_no long, text string, eol string")


def test_quota_boundary(spark):
    owners = spark.createDataFrame([(1, 1e-9 * 100)], "owner_id long, quota_gb double")
    jobs = spark.createDataFrame([], "job_id long, owner_id long")
    job_files = spark.createDataFrame([], "job_id long, file_id long")
    stored = spark.createDataFrame([], "file_id long, size_bytes long, sha256 string")
    usage = catalog.storage_usage(owners, jobs, job_files, stored).first()
    assert usage.quota_bytes == 100 and usage.used_bytes == 0 and not usage.over_quota


def test_zprime_needs_two_wells_per_group(spark):
    ann = spark.createDataFrame([(1, 90.0, "POS"), (1, 80.0, " pos"), (1, 10.0, "neg"), (1, 20.0, "NEG ")],
                                "link_id long, pct_positive double, well_label string")
    r = quality.plate_zprime(ann).first()
    assert r.n_pos == 2 and r.n_neg == 2
    assert math.isclose(r.z_prime, 1 - 3 * (math.sqrt(50) + math.sqrt(50)) / 70)


def test_line_dedup_fallback_gives_the_same_rows(spark, monkeypatch):
    from platelens.operators import cells as cells_ops
    rows = [(1, 2, "A1", 1, 1, 1.0, None)] * 3 + [(1, 3, "A1", 1, 2, float("nan"), 2.0)] * 2 + [(2, 2, "B1", 1, 1, 0.0, 0.0)]
    data = cells(spark, rows)
    fast = sorted(map(tuple, cells_ops.distinct_cells(data).collect()), key=str)
    monkeypatch.setattr(cells_ops, "REPEATED_KEYS_MAX", 0)
    fallback = sorted(map(tuple, cells_ops.distinct_cells(data).collect()), key=str)
    assert len(fast) == 3 and str(fast) == str(fallback)
