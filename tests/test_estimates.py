"""Approximate, sampled and searched outputs checked against brute force on small data."""

import math

import numpy as np
import pandas as pd

from platelens.operators import profiles
from tests.helpers import cells


def distinct_cell_frame(spark, data_root):
    df = spark.read.parquet(str(data_root / "sf0.01" / "cell_data.parquet"))
    return df, df.toPandas().drop_duplicates(["file_id", "line_no"])


def rank_ok(values: np.ndarray, chosen: float, target: float, n: int) -> bool:
    low, high = (values < chosen).sum() + 1, (values <= chosen).sum()
    slack = 0.01 * n + 1
    return high >= target - slack and low <= target + slack


def test_deciles_within_rank_bound(spark, data_root):
    df, pdf = distinct_cell_frame(spark, data_root)
    for r in profiles.channel_quantiles_approx(df).collect():
        values = pdf.loc[pdf.file_id == r.file_id, r.channel].dropna().to_numpy()
        assert rank_ok(values, r.value, r.q * len(values), len(values))


def test_median_approx_within_rank_bound(spark, data_root):
    df, pdf = distinct_cell_frame(spark, data_root)
    pdf = pdf.assign(plate_row=pdf.well.str[:1], plate_col=pdf.well.str[1:])
    groups = {k: g for k, g in pdf.groupby(["file_id", "plate_row", "plate_col"])}
    for r in profiles.well_median_approx(df).collect():
        values = groups[(r.file_id, r.plate_row, r.plate_col)][r.channel].dropna().to_numpy()
        assert r.n == len(values) and rank_ok(values, r.median_value, len(values) / 2, len(values))


def test_distinct_cells_within_five_percent(spark, data_root):
    df, pdf = distinct_cell_frame(spark, data_root)
    exact = pdf.drop_duplicates(["file_id", "well", "site", "cell"]).groupby("file_id").size()
    for r in profiles.distinct_cells_approx(df).collect():
        assert abs(r.approx_cells - exact[r.file_id]) <= 0.05 * exact[r.file_id]


def test_sample_sizes_per_well(spark, data_root):
    df, pdf = distinct_cell_frame(spark, data_root)
    sample = profiles.sample_cells_per_well(df, k=7).toPandas()
    assert not sample.duplicated(["file_id", "line_no"]).any()
    got = sample.groupby(["file_id", "well"]).size()
    want = pdf.groupby(["file_id", "well"]).size().clip(upper=7)
    assert got.sort_index().equals(want.sort_index())
    merged = sample.merge(pdf, on=list(sample.columns), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()


def brute_otsu(counts: np.ndarray, top: float) -> int:
    centres = (np.arange(400) + 0.5) * top / 400
    best_k, best = 1, -1.0
    total = counts.sum()
    for k in range(1, 400):
        c0, c1 = counts[:k].sum(), counts[k:].sum()
        if c0 == 0 or c1 == 0:
            score = 0.0
        else:
            m0 = (counts[:k] * centres[:k]).sum() / c0
            m1 = (counts[k:] * centres[k:]).sum() / c1
            score = (c0 / total) * (c1 / total) * (m0 - m1) ** 2
        if score > best + 1e-12 * max(1.0, best):
            best_k, best = k, score
    return best_k


def test_otsu_matches_exhaustive_search(spark, data_root):
    df, _ = distinct_cell_frame(spark, data_root)
    hist = profiles.channel_histogram(df)
    h = hist.toPandas()
    for r in profiles.otsu_thresholds(hist).collect():
        g = h[(h.file_id == r.file_id) & (h.channel == r.channel)]
        counts = np.zeros(400)
        counts[g.bin.to_numpy()] = g.n.to_numpy()
        top = g.max_value.iloc[0]
        assert r.best_k == brute_otsu(counts, top)
        assert math.isclose(r.threshold, r.best_k * top / 400)


def brute_clip(values):
    kept, rounds = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((x - m) ** 2 for x in kept) / (len(kept) - 1))
        remaining = [x for x in kept if abs(x - m) <= 2 * s]
        dropped = len(remaining) < len(kept)
        if dropped:
            kept, rounds = remaining, rounds + 1
        if not dropped or s == 0 or len(remaining) < 3:
            return len(kept), rounds, sum(kept) / len(kept)


def test_join_of_many_groups_deals_one_group_to_several_tasks(spark):
    from pyspark.sql import functions as F

    from platelens.functions.joins import join_groups
    rows = spark.range(0, 10_000, 1, 4).select((F.col("id") % 100 == 0).cast("int").alias("g"), "id")
    groups = spark.createDataFrame([(0, "most"), (1, "few")], "g int, name string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = join_groups(rows, groups, ["g"], max_rows=1)
        assert salted.where("name = 'most'").select(F.spark_partition_id()).distinct().count() > 1
        assert salted.columns == ["g", "id", "name"]
        assert sorted(salted.collect()) == sorted(join_groups(rows, groups, ["g"]).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_exact_median_on_skewed_group(spark):
    from platelens.operators.order_stats import exact_median, nearest_rank_percentile
    rng = np.random.default_rng(5)
    big = np.concatenate([rng.integers(0, 50, 20000).astype(float), np.zeros(5000)])
    small = np.array([3.0, 1.0, 2.0, 10.0])
    pdf = pd.DataFrame({"g": [1] * len(big) + [2] * len(small), "v": np.concatenate([big, small])})
    df = spark.createDataFrame(pdf)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=100).collect()}
    assert got == {1: float(np.median(big)), 2: 2.5}
    p99 = {r.g: r.value for r in nearest_rank_percentile(df, ["g"], "v", 99, accuracy=100).collect()}
    assert p99[1] == float(np.sort(big)[math.ceil(0.99 * len(big)) - 1])


def test_mixture_threshold_splits_two_populations(spark):
    rng = np.random.default_rng(11)
    dim, bright = np.expm1(rng.normal(3.0, 0.3, 3000)), np.expm1(rng.normal(7.0, 0.4, 1000))
    rows = [(1, i + 2, "A1", 1, i + 1, float(v), 1.0) for i, v in enumerate(np.concatenate([dim, bright]))]
    from platelens.operators import populations
    r = populations.gate_mixture_threshold(cells(spark, rows)).where("channel = 'oct4'").first()
    assert 3.5 < r.log_threshold < 6.5 and abs(r.weight_dim - 0.75) < 0.05


def test_pca_and_kmeans_cover_complete_cells(spark):
    rng = np.random.default_rng(13)
    pts = np.concatenate([rng.normal(0, 1, (200, 2)), rng.normal(10, 1, (200, 2))])
    rows = [(1, i + 2, "A1", 1, i + 1, float(a), float(a + b * 0.1)) for i, (a, b) in enumerate(pts)]
    rows.append((1, 999, "A1", 1, 999, None, 1.0))  # missing a channel: left out
    from platelens.operators import populations
    pcs = populations.cell_pca_embedding(cells(spark, rows)).toPandas()
    assert len(pcs) == 400 and pcs.pc1.var() > pcs.pc2.var()
    km = populations.cell_clusters_kmeans(cells(spark, rows), k=2).toPandas()
    assert len(km) == 400
    first_half = km[km.line_no < 202].cluster
    assert first_half.nunique() == 1 and km[km.line_no >= 202].cluster.nunique() == 1
    assert set(km.cluster) == {0, 1}
