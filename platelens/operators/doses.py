"""Dose-response curves from plates whose columns are labelled with doses."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions import fits
from platelens.functions.joins import deal_groups
from platelens.operators.layouts import trim_space

cloudpickle.register_pickle_by_value(fits)

# A dose in micromoles; the first letter of the unit is the micro sign or the Greek letter.
DOSE = r"^([0-9]+(?:\.[0-9]*)?) *[\u00b5\u03bc]M$"
LEAST_DOSES = 4


def dose_of(label: Column) -> Column:
    """The dose that a column label names, or null."""
    dose = F.nullif(F.regexp_extract(trim_space(label), DOSE, 1), F.lit("")).cast("double")
    return F.when(dose > 0, dose)


def dose_response_curves(annotated: DataFrame, job_files: DataFrame) -> DataFrame:
    """Per job and row label with at least four doses: the curve that fits percent positive best.

    ``pct_positive = bottom + (top - bottom) / (1 + (ec50 / dose) ^ hill)`` with
    ``bottom`` and ``top`` from 0 to 100, ``hill`` from 0.5 to 4 and ``ec50`` within
    the doses used. ``annotated`` holds labelled well summaries. Wells are reduced
    to count, mean and squared deviations per dose, from which the squared error
    of any curve follows, so a task holds one row per dose however many plates a
    job has.
    """
    dosed = (annotated.withColumn("dose", dose_of(F.col("col_label"))).where("dose is not null and row_label is not null")
             .join(job_files.select("link_id", "job_id"), "link_id"))
    per_dose = dosed.groupBy("job_id", "row_label", "dose").agg(
        F.count("*").alias("n"), F.avg("pct_positive").alias("mean"),
        (F.var_pop("pct_positive") * F.count("*")).alias("within"))
    return (deal_groups(per_dose, ["job_id", "row_label"]).groupBy("job_id", "row_label").applyInPandas(
        lambda doses: fits.dose_curve(doses, LEAST_DOSES),
        "job_id long, row_label string, n_wells long, n_doses long, bottom double, top double, ec50 double, hill double, "
        "rss double"))
