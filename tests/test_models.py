"""Overlapping files, learned scores, dose curves and mixtures against plain computations on made-up plates."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from platelens.functions import fits
from platelens.operators import controls, doses, overlaps, populations
from platelens.operators.wells import plate_profile
from tests.helpers import cells


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    # Every file holds one common measurement; some are copies, parts or mixtures of others.
    base = [(f"B{i % 7}", 1, i, float(i), None if i % 5 == 0 else 1.0) for i in range(60)]
    content = {i: [("A1", 1, 0, 0.0, None)] + rng.sample(base, rng.choice([5, 20, 45])) for i in range(1, 13)}
    content[20] = list(content[3])
    content[21] = content[3][:4]
    content[22] = [("C1", 1, i, None, float(i)) for i in range(8)]  # the same numbers in the other channel
    content[23] = [("C1", 1, i, float(i), None) for i in range(8)]
    content[24] = [("A1", 1, 0, 0.0, None)]
    rows = [(f, n + 2, *m) for f, ms in content.items() for n, m in enumerate(ms + ms[:3])]
    stored = spark.createDataFrame([(3, "x"), (20, "x"), (21, "y")], "file_id long, sha256 string")
    table = cells(spark, rows + rows[:40])
    for share in (0.5, 1 / 3, 1.0):
        want = {}
        for a, b in itertools.combinations(sorted(content), 2):
            one, two = set(content[a]), set(content[b])
            if len(one & two) / min(len(one), len(two)) >= share:
                want[a, b] = (len(one & two), len(one & two) / min(len(one), len(two)))
        got = {(r.file_a, r.file_b): r for r in overlaps.overlapping_files(table, stored, share).collect()}
        assert {k: (r.n_shared, r.share) for k, r in got.items()} == want
    assert (got[3, 20].same_bytes, got[3, 21].same_bytes, got[3, 24].same_bytes) == (True, False, None)
    assert overlaps.overlapping_files(table.limit(0), stored).isEmpty()
    with pytest.raises(ValueError):
        overlaps.overlapping_files(table, stored, 0)


def test_control_scores_come_from_the_best_weights(spark):
    rng = np.random.default_rng(5)
    wells = {"A1": 1.0, "A2": 0.0, "B1": 0.4, "B2": 0.9}
    data = [(f, well, *np.round(np.exp(rng.normal(4 + shift, 1, 2)), 2), 7.0) for f in (1, 2)
            for well, shift in wells.items() for _ in range(40 + 9 * f)]
    rows = [(f, i + 2, well, 1, i, float(a), float(b), c) for i, (f, well, a, b, c) in enumerate(data)]
    rows += [rows[0], (1, 9999, "A1", 1, 1, None, 3.0, 7.0)]
    table = cells(spark, rows, ("oct4", "sox17", "flat"))
    stored = spark.createDataFrame([(1, ["OCT4", "SOX17", "FLAT"]), (2, ["SOX17"])], "file_id long, channels array<string>")
    links = spark.createDataFrame([(10, 1, 1), (11, 2, 2), (12, 1, 1), (13, 3, 1)], "link_id long, job_id long, file_id long")
    jobs = spark.createDataFrame([(1, 5), (2, 5), (3, 6)], "job_id long, layout_id long")
    layouts = spark.createDataFrame(
        [(5, ["", ""], ["", ""], [" POS", "neg", "", "x"]), (6, ["", ""], ["", ""], ["pos", "pos", "", "x"])],
        "layout_id long, row_labels array<string>, col_labels array<string>, well_labels array<string>")
    got = controls.control_trained_scores(links, jobs, layouts, stored, table, plate_profile(table)).toPandas()
    assert sorted(got.link_id.unique()) == [10, 11, 12]  # the last link has no negative controls
    for link_id, file_id, used in ((10, 1, (2, 3)), (11, 2, (3,)), (12, 1, (2, 3))):
        own = [d for d in data if d[0] == file_id]
        well = np.array([d[1] for d in own])
        x = np.log1p(np.array([[d[i] for i in used] for d in own]))
        train = np.isin(well, ["A1", "A2"])
        x = np.column_stack([np.ones(len(x)), (x - x[train].mean(0)) / x[train].std(0)])
        y, share = (well == "A1")[train], np.where(well == "A1", 0.5 / (well == "A1").sum(), 0.5 / (well == "A2").sum())[train]
        w = np.zeros(x.shape[1])
        for _ in range(20000):  # plain gradient descent
            slope = x[train].T @ (share * (1 / (1 + np.exp(-x[train] @ w)) - y)) + 0.02 * np.r_[0, w[1:]]
            w -= slope
        assert np.abs(slope).max() < 1e-9
        p = 1 / (1 + np.exp(-x @ w))
        mine = got[got.link_id == link_id]
        for r in mine.itertuples():
            at = well == r.plate_row + r.plate_col
            assert r.n_cells == at.sum() and abs(r.mean_score - p[at].mean()) < 1e-6
        assert len(mine) == 4


def test_dose_curves_are_as_good_as_a_dense_search(spark):
    rng = np.random.default_rng(6)
    rows, steps = [], {"rise": [2, 3, 5, 60, 80, 85], "fall": [95, 90, 40, 12, 5, 6], "noise": list(rng.uniform(0, 100, 6)),
                       "flat": [0, 0, 0, 0, 0, 0], "few": [1, 2, 3]}
    labels = ["0.5 µM", " 1 μM ", "2µM", "4. µM", "8  µM", "16 µM", "0 µM", "µM", "-1 µM"]
    for compound, levels in steps.items():
        for link, (i, level) in itertools.product((1, 2), enumerate(levels)):
            rows.append((link, compound, labels[i], float(np.clip(level + link, 0, 100))))
        rows += [(1, compound, label, 50.0) for label in labels[6:]]
    wells = spark.createDataFrame(rows + [(1, None, "1 µM", 1.0)], "link_id long, row_label string, col_label string, pct_positive double")
    links = spark.createDataFrame([(1, 7), (2, 7)], "link_id long, job_id long")
    got = {r.row_label: r for r in doses.dose_response_curves(wells, links).collect()}
    assert set(got) == {"rise", "fall", "noise", "flat"}
    at = np.repeat([0.5, 1, 2, 4, 8, 16], 2)
    hill, ec50 = np.meshgrid(np.linspace(0.5, 4, 36), np.geomspace(0.5, 16, 200))
    for compound, r in got.items():
        y = np.array([p for d in labels[:6] for _, c, label, p in rows if c == compound and label == d])
        assert (r.job_id, r.n_wells, r.n_doses) == (7, 12, 6)
        assert 0 <= r.bottom <= 100 and 0 <= r.top <= 100 and 0.5 <= r.hill <= 4 and 0.5 <= r.ec50 <= 16
        assert abs(((y - r.bottom - (r.top - r.bottom) / (1 + (r.ec50 / at) ** r.hill)) ** 2).sum() - r.rss) < 1e-6
        lowest = np.inf
        for bottom, top in itertools.product(np.linspace(0, 100, 26), repeat=2):
            curve = bottom + (top - bottom) / (1 + (ec50[..., None] / at) ** hill[..., None])
            lowest = min(lowest, ((y - curve) ** 2).sum(-1).min())
        assert r.rss <= lowest * 1.0001 + 1e-6


def test_mixtures_fit_as_well_as_one_on_single_values(spark):
    rng = np.random.default_rng(7)
    values = {1: np.r_[rng.normal(3, 0.3, 900), rng.normal(7, 0.5, 300)], 2: rng.normal(5, 0.4, 500),
              3: np.r_[np.full(50, 2.0), rng.normal(6, 1, 50)], 4: np.full(9, 1.0), 5: np.log([2.0, 3.0])}
    rows = [(f, i + 2, "A1", 1, i, float(np.exp(v)), 0.0) for f, vs in values.items() for i, v in enumerate(vs)]
    rows += [(1, 99999, "A1", 1, 1, -1.0, None), (1, 99998, "A1", 1, 1, None, None), rows[0]]
    table = cells(spark, rows)
    got = {r.file_id: r for r in populations.channel_mixture_components(table).collect()}
    assert {f: r.n for f, r in got.items()} == {f: len(v) for f, v in values.items()}
    assert got[4].mean_dim is None and got[4].weight_dim is None
    for f in (1, 2, 3, 5):
        x, r = np.log(np.exp(np.sort(values[f]))), got[f]
        half = np.arange(len(x)) < len(x) // 2
        belongs, before, now = np.stack([half, ~half]).astype(float), -np.inf, -1e300

        def density(pi, mu, sd):
            return np.stack([p * np.exp(-0.5 * ((x - m) / s) ** 2) / s / np.sqrt(2 * np.pi) for p, m, s in zip(pi, mu, sd)])

        while now - before > 1e-11:
            n = belongs.sum(1)
            mu = belongs @ x / n
            sd = np.maximum([np.sqrt(b @ (x - m) ** 2 / k) for b, m, k in zip(belongs, mu, n)], 0.05)
            parts = density(n / len(x), mu, sd)
            before, now = now, np.log(parts.sum(0)).mean()
            belongs = parts / parts.sum(0)
        mine = density((r.weight_dim, r.weight_bright), (r.mean_dim, r.mean_bright), (r.sd_dim, r.sd_bright))
        assert np.log(mine.sum(0)).mean() >= now - 0.001
        assert abs(r.weight_dim + r.weight_bright - 1) < 1e-9 and r.mean_dim <= r.mean_bright
        assert min(r.sd_dim, r.sd_bright) >= 0.05 - 1e-12
    cut = populations.gate_mixture_threshold(table).where("file_id = 1").first()
    assert np.exp(4) < cut.threshold < np.exp(6.5) and cut.mean_dim == got[1].mean_dim
    assert isinstance(populations.gate_mixture_threshold(table.limit(0)).toPandas(), pd.DataFrame)


def test_mixtures_settle_where_very_many_plain_rounds_end(spark, monkeypatch):
    rng = np.random.default_rng(84)
    x = np.r_[rng.normal(6, 1.3, 200), rng.normal(2.4, 0.1, 5)]  # a small group that rounds draw near to slowly
    r = populations.channel_mixture_components(cells(spark, [(1, i, "A1", 1, i, float(v), 0.0) for i, v in enumerate(np.exp(x))])).first()

    def heights(pi, mu, sd):
        return np.stack([p * np.exp(-0.5 * ((x - m) / s) ** 2) / s / np.sqrt(2 * np.pi) for p, m, s in zip(pi, mu, sd)])

    upper = np.argsort(np.argsort(x)) / len(x) - 0.5
    belongs = np.clip(np.stack([-upper, upper + 1 / len(x)]) * len(x), 0, 1)
    belongs[0] = 1 - belongs[1]
    for _ in range(20_000):
        n = belongs.sum(1)
        mu = belongs @ x / n
        parts = heights(n / len(x), mu, np.maximum([np.sqrt(b @ (x - m) ** 2 / k) for b, m, k in zip(belongs, mu, n)], 0.05))
        belongs = parts / parts.sum(0)
    mine = heights((r.weight_dim, r.weight_bright), (r.mean_dim, r.mean_bright), (r.sd_dim, r.sd_bright))
    assert np.log(mine.sum(0)).mean() >= np.log(parts.sum(0)).mean() - 0.001

    rounds, single = [], fits._mixture_round
    monkeypatch.setattr(fits, "_mixture_round", lambda *at: rounds.append(1) or single(*at))
    fits._mixture(np.ones(len(x)), x)
    assert len(rounds) < 200
