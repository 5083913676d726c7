"""What treatments do to their wells, and how the untreated controls drift from plate to plate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.joins import deal_groups, materialize
from platelens.operators.quality import control_kind

# Ends of a distribution with less than this probability are cut off, which keeps sums over many plates short.
NEGLIGIBLE = 1e-13
# Parts in which the plates of one job are first put together.
PARTS = 32
CHANCES = "job_id long, well_label string, part long, n_wells long, n_pairs long, wins long, least long, chances array<double>"


def doubled_ranks(values: np.ndarray) -> np.ndarray:
    """Twice the rank of each value from 1, ties sharing their mean rank, as whole numbers."""
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    last = np.cumsum(counts)
    return (2 * last - counts + 1)[which]


def rank_sum_chances(ranks: np.ndarray, size: int) -> tuple[int, np.ndarray]:
    """The exact distribution of the sum of ``size`` of these ranks drawn at random: its least sum and the chances from there.

    The ranks are gone through one by one. With ``k`` drawn so far, the next is
    drawn with the share of draws left among the ranks left.
    """
    shifted = np.sort(ranks) - ranks.min()
    chances = np.zeros((size + 1, int(shifted[len(shifted) - size:].sum()) + 1))
    chances[0, 0] = 1.0
    left = (size - np.arange(size + 1))[:, None]
    for seen, rank in enumerate(shifted):
        drawn = chances * np.clip(left / (len(shifted) - seen), 0, 1)
        chances -= drawn
        chances[1:, rank:] += drawn[:-1, :chances.shape[1] - rank]
    return int(size * ranks.min()), chances[size]


def _trim(least: int, chances: np.ndarray) -> tuple[int, np.ndarray]:
    first = int(np.searchsorted(np.cumsum(chances), NEGLIGIBLE))
    last = len(chances) - int(np.searchsorted(np.cumsum(chances[::-1]), NEGLIGIBLE))
    return least + first, chances[first:max(last, first + 1)]


def _convolve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if min(len(a), len(b)) < 200:
        return np.convolve(a, b)
    n = len(a) + len(b) - 1
    return np.clip(np.fft.irfft(np.fft.rfft(a, n) * np.fft.rfft(b, n), n), 0, None)


def _plate_chances(plate: pd.DataFrame) -> pd.DataFrame:
    """For each treatment on one plate: pairs with controls, doubled wins over them, and how wins fall by chance."""
    control = plate["control"].to_numpy()
    values, out = plate["pct_positive"].to_numpy(float), []
    for label, at in plate[~control].groupby("well_label").indices.items():
        treated = values[~control][at]
        n, m = len(treated), int(control.sum())
        ranks = doubled_ranks(np.concatenate([treated, values[control]]))
        # Twice the won pairs are the treated wells' doubled ranks less those that they take from each other.
        wins = int(ranks[:n].sum()) - n * (n + 1)
        if n <= m:
            least, chances = rank_sum_chances(ranks, n)
            least -= n * (n + 1)
        else:
            lost, chances = rank_sum_chances(ranks, m)
            least, chances = 2 * n * m - (lost - m * (m + 1) + len(chances) - 1), chances[::-1]
        least, chances = _trim(least, chances)
        out.append((plate["job_id"].iloc[0], label, plate["link_id"].iloc[0] % PARTS, n, n * m, wins, least, chances))
    return pd.DataFrame(out, columns=["job_id", "well_label", "part", "n_wells", "n_pairs", "wins", "least", "chances"])


def _joined(plates: pd.DataFrame) -> Iterator[tuple]:
    """For each treatment, one distribution for the sum over independent plates, put together in pairs so that lengths stay alike."""
    job, parts = plates["job_id"].iat[0], plates["part"].to_numpy()
    sums, leasts, chances = plates[["n_wells", "n_pairs", "wins"]].to_numpy(), plates["least"].tolist(), plates["chances"].tolist()
    for label, at in plates.groupby("well_label").indices.items():
        found = [(leasts[i], chances[i]) for i in at]
        while len(found) > 1:
            joined = [_trim(a + b, _convolve(x, y)) for (a, x), (b, y) in zip(found[::2], found[1::2], strict=False)]
            found = joined + found[len(found) - len(found) % 2:]
        yield (job, label, parts[at[0]], *sums[at].sum(axis=0).tolist(), *found[0])


def _together(plates: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(list(_joined(plates)), columns=list(plates.columns))


def _tested(plates: pd.DataFrame) -> pd.DataFrame:
    out = []
    for job, label, _, wells, pairs, wins, least, chances in _joined(plates):
        away = np.abs((least + np.arange(len(chances))) / (2 * pairs) - 0.5)
        p = min(1.0, float(chances[away >= abs(wins / (2 * pairs) - 0.5) - 1e-9].sum()))
        out.append((job, label, wells, pairs, wins / (2 * pairs), p))
    return pd.DataFrame(out, columns=["job_id", "well_label", "n_wells", "n_pairs", "share_above", "p_value"])


def treatment_effects(annotated: DataFrame, job_files: DataFrame, least_wells: int = 2) -> DataFrame:
    """Per job and treatment: how often its wells exceed negative controls of their plate, and whether chance explains it.

    ``annotated`` holds labelled well summaries. Wells are only compared
    within a plate, so differences between plates do not matter. ``p_value`` is the exact two-sided
    probability over all ways to deal the percentages within plates, and
    ``q_value`` corrects it for the number of treatments in the job (Benjamini-Hochberg).
    Plates are worked out one per task and then put together in parts.
    """
    wells = (annotated.where("well_label is not null and n_cells > 0").join(job_files.select("link_id", "job_id"), "link_id")
             .select("job_id", "link_id", "well_label", "pct_positive",
                     F.coalesce(control_kind(F.col("well_label")) == "neg", F.lit(False)).alias("control"))
             .withColumn("_has", F.max("control").over(Window.partitionBy("link_id"))).where("_has").drop("_has"))
    wells, treatment = materialize(wells), ["job_id", "well_label"]
    # Labels that name a single well, which many layouts have, are left out before any plate is worked out.
    tested = wells.where("not control").groupBy(*treatment).count().where(F.col("count") >= least_wells).select(*treatment)
    # They are as many as treatments and named by text, so they are joined where the wells are and never gathered on the driver.
    wells = wells.where("control").unionByName(wells.where("not control").join(tested, treatment, "left_semi"))
    plates = deal_groups(wells, ["link_id"]).groupBy("link_id").applyInPandas(_plate_chances, CHANCES)
    parts = deal_groups(plates, ["job_id", "part"]).groupBy("job_id", "part").applyInPandas(_together, CHANCES)
    # A job's treatments are dealt to groups, each with all parts of its treatments.
    share = F.pmod(F.xxhash64("well_label"), F.lit(PARTS)).alias("_share")
    tested = parts.groupBy("job_id", share).applyInPandas(
        _tested, "job_id long, well_label string, n_wells long, n_pairs long, share_above double, p_value double")
    job = Window.partitionBy("job_id")
    by_p = job.orderBy("p_value", "well_label")
    scaled = F.col("p_value") * F.count("*").over(job) / F.row_number().over(by_p)
    return (tested.withColumn("_scaled", scaled)
            .withColumn("q_value", F.least(F.lit(1.0), F.min("_scaled").over(by_p.rowsBetween(0, Window.unboundedFollowing))))
            .drop("_scaled"))


def control_drift(labels: DataFrame, job_files: DataFrame, stored_files: DataFrame, well_means: DataFrame,
                  window: int = 20, least_files: int = 5, limit: float = 3.0) -> DataFrame:
    """Per stored file and channel: the level of its negative controls against the owner's files just before it.

    ``labels`` is ``resolve_labels``, ``well_means`` is ``well_channel_means``. A level is the median of the control
    wells' means. It counts as drifted when it lies more than ``limit`` standard deviations from the mean of up
    to ``window`` earlier files; with fewer than ``least_files`` of them, or equal levels, nothing is said.
    """
    controls = (labels.where(control_kind(F.col("well_label")) == "neg").join(job_files.select("link_id", "file_id"), "link_id")
                .select("file_id", "plate_row", "plate_col").distinct())
    levels = (well_means.join(controls, ["file_id", "plate_row", "plate_col"]).where("mean_value is not null")
              .groupBy("file_id", "channel").agg(F.median("mean_value").alias("level")))
    files = stored_files.where("owner_id is not null").select("file_id", "owner_id", "stored_at")
    before = Window.partitionBy("owner_id", "channel").orderBy("stored_at", "file_id").rowsBetween(-window, -1)
    enough = (F.col("n_baseline") >= least_files) & (F.col("baseline_sd") > 1e-9 * F.col("baseline_mean"))
    return (materialize(levels).join(files, "file_id").select(
        "file_id", "channel", "level", F.count("level").over(before).alias("n_baseline"),
        F.avg("level").over(before).alias("baseline_mean"), F.stddev_samp("level").over(before).alias("baseline_sd"))
        .withColumn("z", F.when(enough, (F.col("level") - F.col("baseline_mean")) / F.col("baseline_sd")))
        .withColumn("drifted", F.coalesce(F.abs("z") > limit, F.lit(False))))
