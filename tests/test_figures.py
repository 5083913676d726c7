"""Heatmap figures and position scores over small plates."""

import numpy as np

from platelens.operators import quality

ANNOTATED = ("link_id long, plate_row string, plate_col string, n_cells long, n_positive long, pct_positive double, "
             "row_label string, col_label string, well_label string")
COMPARED = ("comparison_id long, plate_row string, plate_col string, mean_pct double, sd_pct double, row_label string, "
            "col_label string, well_label string")


def test_figures_name_wells_by_label_or_axes(spark):
    annotated = spark.createDataFrame([(1, "A", "01", 8, 2, 25.0, "dose", "day", "neg"),
                                       (2, "B", "02", 3, 0, 0.0, None, None, None)], ANNOTATED)
    compared = spark.createDataFrame([(7, "A", "01", 33.333, None, None, None, None),
                                      (7, "A", "02", 10.0, 4.26, None, None, None)], COMPARED)
    rows = {(r.subject, r.subject_id, r.metric, r.plate_col): r for r in quality.heatmap_figures(annotated, compared).collect()}
    assert len(rows) == 10
    labelled = rows["job_file", 1, "n_cells", "01"]
    assert labelled.hover_text == "Row: dose<br>Col: day<br>Cell: neg<br>Count: 8" and labelled.color_max == 8.0
    plain = rows["job_file", 2, "pct_positive", "02"]
    assert plain.hover_text == "Row: B<br>Col: 02<br>Cell: B_02<br>Percent: 0.0"
    assert plain.value == 0.0 and plain.shown is None and plain.color_max == 100.0
    assert rows["comparison", 7, "mean_pct", "01"].hover_text.endswith("Mean percentage: 33.3")
    missing = rows["comparison", 7, "sd_pct", "01"]
    assert missing.value is None and missing.hover_text.endswith("Std: nan") and missing.color_max == 4.3


def test_position_scores_remove_row_and_column_effects(spark):
    noise = np.array([[0, 1, -1, 0], [1, 0, 0, -1], [-1, 0, 40, 1], [0, -1, 1, 0]], float)
    grid = noise + np.array([[10], [20], [30], [15]]) + np.array([[0, 5, 2, 8]])
    rows = [(1, "ABCD"[i], str(j), float(grid[i, j])) for i in range(4) for j in range(4)]
    flat = [(2, "A", str(j), 0.0) for j in range(3)]
    summary = spark.createDataFrame(rows + flat, "link_id long, plate_row string, plate_col string, pct_positive double")
    scored = quality.plate_position_scores(summary).collect()
    plate = {(r.plate_row, r.plate_col): r.score for r in scored if r.link_id == 1}
    assert len(plate) == 16 and max(plate, key=lambda k: abs(plate[k])) == ("C", "2") and plate["C", "2"] > 10
    assert [(r.residual, r.score) for r in scored if r.link_id == 2] == [(0.0, None)] * 3
