"""Steps over the cell table hold and move little per cell, and still count and order every cell."""

import numpy as np
import pytest

from platelens import run
from platelens.operators import effects, gating, populations, profiles, wells
from tests.helpers import cells, link

# Jobs over well summaries whose whole plan can be seen.
SUMMARY_JOBS = (
    "percent_positive",
    "annotate_wells",
    "condition_summary",
    "gate_by_experiment",
    "rethreshold_experiments",
    "well_summary",
    "well_summary_rollup",
    "well_zscore_outliers",
    "heatmap_cells",
    "plate_edge_effect",
    "plate_matrix",
    "plate_zprime",
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", SUMMARY_JOBS)
def test_no_aggregation_holds_a_row_per_line(spark, data_root, name):
    plan = plan_of(getattr(run, name)(spark, str(data_root / "odd")))
    keys = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert keys and not any(key.strip().startswith("line_no#") for group in keys for key in group.split(","))


def test_lines_are_counted_once_across_blocks(spark):
    lines = [-65, -64, -1, 0, 1, 62, 63, 64, 127, 128, 10**12]
    data = cells(spark, [(1, n, "B02", 1, 1, float(i), 0.0) for i, n in enumerate(lines)] * 2)
    job_files, stored = link(spark, "5;0")
    gated = gating.gate_by_experiment(job_files, stored, data)
    assert sorted((r.line_no, r.is_positive) for r in gated.collect()) == [(n, i >= 5) for i, n in enumerate(lines)]
    row = gating.well_summary(job_files, stored, data).first()
    assert (row.n_cells, row.n_positive) == (11, 6)
    assert wells.well_counts(data).first().n_cells == 11


def test_medians_of_small_and_crowded_wells_agree(spark):
    rows = [(1, n, f"B0{n % 3}", 1, n, float(n * n % 17), None if n % 2 else float(n)) for n in range(40)]
    data = cells(spark, [*rows, *rows[:9]])
    few, many, mixed = (sorted(map(tuple, profiles.well_channel_medians(data, crowded_from=n).collect())) for n in (1000, 1, 16))
    assert few == many == mixed and len(few) == 6


def test_treatments_are_not_gathered_on_the_driver(spark):
    annotated = spark.createDataFrame(
        [(k, label, 5, float(p)) for k in (1, 2) for label, p in (("neg", 1), ("neg", 2), ("a", 3), ("b", 0))],
        "link_id long, well_label string, n_cells long, pct_positive double")
    tested = effects.treatment_effects(annotated, spark.createDataFrame([(1, 7), (2, 7)], "link_id long, job_id long"))
    assert "strategy=broadcast" not in plan_of(tested)
    got = {r.well_label: (r.n_wells, r.n_pairs, r.share_above, round(r.p_value, 9)) for r in tested.collect()}
    assert got == {"a": (2, 4, 1.0, round(2 / 9, 9)), "b": (2, 4, 0.0, round(2 / 9, 9))}


def test_clustering_rounds_read_only_unsettled_files(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(f, n, "A01", 1, n, *map(float, rng.normal(size=2))) for f, size in ((1, 15), (2, 15), (3, 15), (4, 400)) for n in range(size)]
    written, write = [], populations.materialize

    def kept(df):
        written.append(write(df))
        return written[-1]

    monkeypatch.setattr(populations, "materialize", kept)
    monkeypatch.setattr(populations, "START_CELLS", 20)
    got = populations.cell_clusters_kmeans(cells(spark, rows), k=3).collect()
    later = [df for df in written if df.columns == ["file_id", "_x0", "_x1"]]
    assert later and all({r.file_id for r in df.collect()} == {4} and df.count() == 400 for df in later)
    assert len(got) == len(rows) and {r.cluster for r in got} == {0, 1, 2}
