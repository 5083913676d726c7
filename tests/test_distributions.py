"""Distances and pooled quantiles of intensities against plain computations on whole columns."""

import itertools

import numpy as np

from platelens import run
from platelens.operators import shifts
from platelens.operators.wells import plate_profile
from platelens.plans import summaries
from tests.helpers import cells

CHANNELS = ["dapi", "nanog", "gata6", "pax6", "ki67", "edu"]


def plain_distance(a, b):
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def test_distances_equal_plain_ones(spark):
    rng = np.random.default_rng(8)
    values = {1: rng.gamma(2, 300, 400), 2: rng.gamma(2, 330, 300), 3: np.round(rng.gamma(2, 300, 350) / 100) * 100,
              4: np.full(20, 500.0), 5: np.r_[-5.0, -5.0, 0.0, 0.0, 1e6, np.inf], 6: np.linspace(500.0001, 500.0009, 50)}
    rows = [(f, i + 2, "A1", 1, i, float(v), None) for f, vs in values.items() for i, v in enumerate(vs)]
    rows += rows[:30] + [(1, 9999, "A1", 1, 1, None, 2.0), (1, 9998, "A1", 1, 1, float("nan"), None)]
    valid = spark.createDataFrame([(c, 10 * (7 - f), f) for c in (1, 2) for f in values] + [(1, 99, 1)],
                                  "comparison_id long, link_id long, file_id long")
    got = {tuple(r)[:3]: r for r in shifts.replicate_intensity_shift(valid, cells(spark, rows)).collect()}
    file_of = {10 * (7 - f): f for f in values} | {99: 1}
    want = {(c, a, b) for c in (1, 2) for a, b in itertools.combinations(sorted(file_of), 2) if c == 1 or 99 not in (a, b)}
    assert set(got) == want
    for (_, a, b), r in got.items():
        one, two = values[file_of[a]], values[file_of[b]]
        assert (r.channel, r.n_a, r.n_b) == ("oct4", len(one), len(two))
        assert abs(r.distance - plain_distance(one, two)) < 1e-12
    assert got[1, 60, 99].distance == 0


def test_distances_write_no_row_per_pair_and_value(spark, monkeypatch):
    rng = np.random.default_rng(3)
    values = {f: np.r_[np.zeros(40 * f), np.round(rng.gamma(2, 300 + 9 * f, 150), 2)] for f in range(1, 11)}
    rows = [(f, i + 2, "A1", 1, i, float(v), None) for f, vs in values.items() for i, v in enumerate(vs)]
    pairs = spark.createDataFrame([(1, a, b) for a, b in itertools.combinations_with_replacement(values, 2)],
                                  "comparison_id long, file_a long, file_b long")
    written, write = [], shifts.materialize

    def counted(df):
        written.append(write(df))
        return written[-1]

    monkeypatch.setattr(shifts, "materialize", counted)
    whole = shifts.file_distances(pairs, cells(spark, rows)).collect()
    assert max(df.count() for df in written) <= len(rows)
    # Cut into ranges, with zeros that fill more than one, the distances are the same.
    cut = shifts.file_distances(pairs, cells(spark, rows), range_values=300).collect()
    assert sorted(cut) == sorted(whole) and len(whole) == 55
    for r in whole:
        assert abs(r.distance - plain_distance(values[r.file_a], values[r.file_b])) < 1e-12


def test_quantiles_come_from_stored_summaries(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.01")
    table = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("comparison_requests", "jobs", "job_files", "cell_data")}
    links = table["job_files"].toPandas()
    asked = table["comparison_requests"].toPandas().merge(table["jobs"].toPandas()[["job_id"]]).merge(links[["job_id", "file_id"]])
    some = table["comparison_requests"].where(f"comparison_id = {asked.comparison_id.min()}")
    summaries.comparison_channel_quantiles(spark, some, table["jobs"], table["job_files"], table["cell_data"], scratch_dir)
    got = summaries.comparison_channel_quantiles(spark, *table.values(), scratch_dir).toPandas()
    # Cells are not read again: without any, the answer is the same.
    table["cell_data"] = table["cell_data"].limit(0)
    again = summaries.comparison_channel_quantiles(spark, *table.values(), scratch_dir).toPandas()
    keys = ["comparison_id", "channel", "q"]
    assert got.sort_values(keys).n.tolist() == again.sort_values(keys).n.tolist()
    measured = spark.read.parquet(f"{folder}/cell_data.parquet").toPandas().drop_duplicates(["file_id", "line_no"])
    rows = 0
    for comparison_id, files in asked.groupby("comparison_id").file_id:
        pooled = measured[measured.file_id.isin(set(files))]
        for channel in CHANNELS:
            values = pooled[channel].dropna().to_numpy()
            mine = got[(got.comparison_id == comparison_id) & (got.channel == channel)]
            assert len(mine) == (9 if len(values) else 0)
            for r in mine.itertuples():
                low, high = (values < r.value).sum() + 1, (values <= r.value).sum()
                slack = 0.01 * len(values) + 1
                assert r.n == len(values) and low <= high and low - slack <= r.q * r.n <= high + slack
            rows += len(mine)
    assert rows == len(got) > 0
