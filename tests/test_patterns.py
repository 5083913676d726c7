"""Patterns across plates, misplaced replicates, treatment effects and drifting controls against plain computations.

All plates here are made up for the tests.
"""

import datetime as dt
import itertools
import statistics
from math import isclose

import numpy as np

from platelens.operators import effects

SUMMARY = "link_id long, plate_row string, plate_col string, n_cells long, pct_positive double"


def summary_of(spark, plates):
    """Well summaries from one grid of percentages per link; None stands for a well without cells."""
    return spark.createDataFrame([(link, "ABCDEFGH"[r], str(c + 1), int(v is not None), float(v or 0)) for link, grid in plates.items()
                                  for r, line in enumerate(grid) for c, v in enumerate(line)], SUMMARY)


def plain_effect(plates):
    """Share above and its two-sided chance over all ways to deal each plate's percentages: ``plates`` of (treated, controls)."""
    def wins(treated, controls):
        return sum((t > c) + (t == c) / 2 for t in treated for c in controls)

    pairs = sum(len(t) * len(c) for t, c in plates)
    share = sum(wins(t, c) for t, c in plates) / pairs
    dealt = [[wins([(t + c)[i] for i in at], [x for i, x in enumerate(t + c) if i not in at])
              for at in itertools.combinations(range(len(t + c)), len(t))] for t, c in plates]
    return share, statistics.fmean(abs(sum(w) / pairs - 0.5) >= abs(share - 0.5) - 1e-9 for w in itertools.product(*dealt))


def test_treatment_effects_equal_all_ways_to_deal(spark):
    plates = {1: {"drug": [5, 6, 7], " NEG": [1, 2], "neg": [5], "one": [3.0]}, 2: {"drug": [9], "neg": [2, 2, 4, 9], "dmso": [2, 4]},
              3: {"drug": [1, 1, 1]}, 4: {"neg": [1, 2, 3], "drug": [4, 5, 6, 7, 8]}}
    jobs = {1: 100, 2: 100, 3: 100, 4: 200}
    rows = [(link, "A", str(i), 1, float(v), label) for link, plate in plates.items()
            for i, (label, v) in enumerate((label, v) for label, values in plate.items() for v in values)]
    rows += [(1, "B", "1", 0, 0.0, "drug"), (1, "B", "2", 5, 0.0, None)]
    found = effects.treatment_effects(spark.createDataFrame(rows, SUMMARY + ", well_label string"),
                                      spark.createDataFrame(list(jobs.items()), "link_id long, job_id long"))
    got = {(r.job_id, r.well_label): tuple(r)[2:] for r in found.collect()}
    drug = plain_effect([([5, 6, 7], [1, 2, 5]), ([9], [2, 2, 4, 9])])
    dmso = plain_effect([([2, 4], [2, 2, 4, 9])])
    alone = plain_effect([([4, 5, 6, 7, 8], [1, 2, 3])])
    want = {(100, "drug"): (4, 13, *drug, min(2 * drug[1], dmso[1])), (100, "dmso"): (2, 8, *dmso, dmso[1]),
            (200, "drug"): (5, 15, *alone, alone[1])}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert np.allclose(got[key], values, rtol=1e-9), key


def test_chances_of_many_plates_stay_exact():
    ranks = effects.doubled_ranks(np.arange(30.0))
    least, chances = effects.rank_sum_chances(ranks, 6)
    assert isclose(chances.sum(), 1.0) and isclose(((least + np.arange(len(chances))) * chances).sum(), 6 * ranks.mean())
    assert np.allclose(effects._convolve(chances, chances), np.convolve(chances, chances), atol=1e-15)


def test_drift_looks_at_earlier_files_of_the_owner_only(spark):
    levels = [10.0, 11.0, 9.0, 10.0, 10.5, 30.0, 10.0]
    day = dt.datetime(2024, 1, 1)
    stored = [(i, 1, day + dt.timedelta(days=i // 2)) for i in range(len(levels))] + [(50, None, day), (60, 2, day)]
    files = [*enumerate(levels), (50, 1.0), (60, 5.0)]
    means = [(f, "A", str(c), "dna", level + shift) for f, level in files for c, shift in ((1, -1.0), (2, 1.0), (3, 500.0))]
    labels = [(f, "A", str(c), label) for f, _ in files for c, label in ((1, "neg"), (2, "Neg "), (3, "drug"))]
    found = effects.control_drift(
        spark.createDataFrame(labels, "link_id long, plate_row string, plate_col string, well_label string"),
        spark.createDataFrame([(f, f) for f, _ in files], "link_id long, file_id long"),
        spark.createDataFrame(stored, "file_id long, owner_id long, stored_at timestamp"),
        spark.createDataFrame(means, "file_id long, plate_row string, plate_col string, channel string, mean_value double"), window=5)
    got = {r.file_id: r for r in found.collect()}
    assert set(got) == {*range(len(levels)), 60}
    for i, level in enumerate(levels):
        before = levels[max(0, i - 5):i]
        assert (got[i].level, got[i].n_baseline) == (level, len(before))
        assert got[i].baseline_sd is None if len(before) < 2 else isclose(got[i].baseline_sd, statistics.stdev(before))
        assert (got[i].z is None) == (len(before) < 5) and got[i].drifted == (i == 5)
    assert tuple(got[60])[2:] == (5.0, 0, None, None, None, False)
