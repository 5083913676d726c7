"""Hit calls and treatment profiles worked out by hand on made-up plates."""

import glob

import numpy as np

from platelens import run
from platelens.operators import controls
from platelens.plans.reports import hit_lists


def test_profiles_count_in_deviations_of_the_controls(spark):
    links = spark.createDataFrame([(1, 7, 100), (2, 7, 101), (3, 8, 999)], "link_id long, job_id long, file_id long")
    stored = spark.createDataFrame([(100,), (101,)], "file_id long")
    names = ["neg", " NEG", "neg", "neg ", "drug", "drug"]
    labels = spark.createDataFrame([(link, "A", str(i), n) for link in (1, 2, 3) for i, n in enumerate(names)],
                                   "link_id long, plate_row string, plate_col string, well_label string")
    values = [10.0, 12.0, 14.0, 20.0, 30.0, 7.0]
    means = [(f, "A", str(i), c, 5, v * factor) for f, factor in ((100, 1.0), (101, 2.0), (999, 1.0)) for i, v in enumerate(values)
             for c in ("x",)] + [(100, "A", str(i), "flat", 5, 3.0) for i in range(6)]
    means = spark.createDataFrame(means, "file_id long, plate_row string, plate_col string, channel string, n long, mean_value double")
    got = {(r.job_id, r.well_label, r.channel): (r.n_wells, r.median_z)
           for r in controls.treatment_profiles(links, stored, labels, means).collect()}
    spread = 1.4826 * np.median(np.abs(np.array(values[:4]) - 13.0))
    assert set(got) == {(7, n, "x") for n in set(names)}
    assert got[7, "drug", "x"][0] == 4 and np.isclose(got[7, "drug", "x"][1], ((30 - 13) + (7 - 13)) / 2 / spread)


def test_both_jobs_run_on_stored_tables(spark, data_root):
    folder = str(data_root / "odd")
    assert run.screen_hits(spark, folder).count() == run.replicate_mean(spark, folder).count()
    assert run.treatment_profiles(spark, folder).columns == ["job_id", "well_label", "channel", "n_wells", "median_z"]
