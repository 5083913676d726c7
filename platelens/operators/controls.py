"""Scores learned from each plate's control wells over all channels.

Every job file has its own logistic regression between cells of positive and
negative control wells. All models are fitted together by Newton's method:
one Spark pass adds up loss, gradient and curvature of every model over its
cells, and a small system per model gives the next weights. Job files of one
stored file whose jobs share a layout have the same cells and labels, so they
share a model.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions import fits
from platelens.functions.columns import channel_columns, plate_col, plate_row, qcol
from platelens.functions.joins import join_groups, materialize, small_table
from platelens.operators.cells import distinct_cells
from platelens.operators.layouts import label_grid, links_with_layouts
from platelens.operators.quality import ROBUST_SCALE, control_kind

cloudpickle.register_pickle_by_value(fits)

RIDGE = 0.01
# Largest component of the gradient at which a model has settled.
TOLERANCE = 1e-8


def _feature(value: Column) -> Column:
    """Log intensity of a value; null if it is missing or not finite."""
    v = value.cast("double")
    return F.when(F.abs(v) < float("inf"), F.log1p(F.greatest(v, F.lit(0.0))))


def _plus(terms: list[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def fit_logistic_models(examples: DataFrame, features: list[str], ridge: float = RIDGE,
                        tolerance: float = TOLERANCE) -> DataFrame:
    """Weights of one balanced ridge logistic regression per ``model``: ``model, weights``.

    ``examples`` has ``model``, ``positive`` (boolean), ``share`` (the example's
    weight) and the feature columns. A model minimises the weighted log-loss
    plus ``ridge`` times the sum of squared weights without the intercept, which
    comes first in ``weights``. A step that does not lower the loss is halved, so
    every model settles; models that have settled leave the passes.
    """
    examples = materialize(examples)
    m = len(features) + 1
    x = [F.lit(1.0), *[F.col(f) for f in features]]
    margin = _plus([F.get("weights", F.lit(i)) * x[i] for i in range(m)])
    signed = F.when(F.col("positive"), F.col("_margin")).otherwise(-F.col("_margin"))
    loss = F.greatest(-signed, F.lit(0.0)) + F.log1p(F.exp(-F.abs(signed)))
    p = F.when(F.col("_margin") >= 0, 1 / (1 + F.exp(-F.col("_margin")))).otherwise(
        F.exp(F.col("_margin")) / (1 + F.exp(F.col("_margin"))))
    pull = F.col("share") * (F.col("_p") - F.when(F.col("positive"), 1.0).otherwise(0.0))
    curve = F.col("share") * F.col("_p") * (1 - F.col("_p"))
    sums = [F.sum(F.col("share") * loss).alias("loss"),
            F.array(*[F.sum(pull * x[i]) for i in range(m)]).alias("gradient"),
            F.array(*[F.sum(curve * x[i] * x[j]) for i in range(m) for j in range(i + 1)]).alias("curvature")]

    state = materialize(examples.select("model").distinct().select(
        "model", F.array_repeat(F.lit(0.0), m).alias("weights"), F.lit(None).cast("array<double>").alias("best"),
        F.lit(float("inf")).alias("best_loss"), F.lit(None).cast("array<double>").alias("step"), F.lit(False).alias("settled")))
    done = None
    while True:
        passed = (join_groups(examples, state.select("model", "weights"), ["model"])
                  .withColumn("_margin", margin).withColumn("_p", p).groupBy("model").agg(*sums))
        state = materialize(state.join(passed, "model").mapInPandas(
            lambda rows: fits.newton_steps(rows, ridge, tolerance), state.schema))
        settled = state.where("settled").select("model", F.col("best").alias("weights"))
        done = settled if done is None else done.unionByName(settled)
        state = state.where("not settled")
        if state.isEmpty():
            return done


def control_trained_scores(job_files: DataFrame, jobs: DataFrame, layouts: DataFrame, stored_files: DataFrame,
                           cell_data: DataFrame, profile: DataFrame) -> DataFrame:
    """Per link and well: the cells scored and their mean probability of being like the positive controls.

    Features are the standardised log intensities of the channels of the link's
    file. Cells that lack one of them are left out, and so are links without
    cells in both kinds of control wells. Stored thresholds play no part.
    """
    channels = channel_columns(cell_data)
    names = [f"x{i}" for i in range(len(channels))]
    links = links_with_layouts(job_files, jobs, layouts).select("link_id", "file_id", "layout_id", "row_labels",
                                                                "col_labels", "well_labels")
    models = links.groupBy("file_id", "layout_id").agg(F.min("link_id").alias("model"))
    links = materialize(links.join(models, ["file_id", "layout_id"]))
    controls = (label_grid(links.where("link_id = model"), profile).withColumn("kind", control_kind(F.col("well_label")))
                .where("kind is not null").select(F.col("link_id").alias("model"),
                                                  F.concat("plate_row", "plate_col").alias("well"),
                                                  (F.col("kind") == "pos").alias("positive")))
    controls = materialize(controls)
    both = controls.groupBy("model").agg(F.countDistinct("positive").alias("kinds")).where("kinds = 2").select("model")
    owned = stored_files.select("file_id", F.transform("channels", F.lower).alias("owned"))
    known = F.size(F.array_except("owned", F.array(*[F.lit(c.lower()) for c in channels]))) == 0
    trained = small_table(links.select("model", "file_id").distinct().join(both, "model").join(owned, "file_id").where(known))

    # A channel that the file does not have is 0 for all its cells, so it gets no weight.
    values = [F.when(F.array_contains("owned", c.lower()), _feature(qcol(c))).otherwise(F.lit(0.0)).alias(n)
              for c, n in zip(channels, names, strict=True)]
    cells = distinct_cells(cell_data.select("file_id", "line_no", "well", *[qcol(c) for c in channels]))
    cells = cells.join(trained, "file_id").select("model", "well", *values).dropna(subset=names)

    training = materialize(cells.join(small_table(controls), ["model", "well"]).select("model", "positive", *names))
    spread = training.groupBy("model").agg(
        F.count_if("positive").alias("n_pos"), F.count_if(~F.col("positive")).alias("n_neg"),
        F.array(*[F.avg(n) for n in names]).alias("mean"),
        F.array(*[F.when(F.max(n) > F.min(n), F.stddev_pop(n)) for n in names]).alias("sd")).where("n_pos > 0 and n_neg > 0")
    spread = materialize(spread)

    def standard(i: int) -> Column:
        return F.coalesce((F.col(names[i]) - F.get("mean", F.lit(i))) / F.get("sd", F.lit(i)), F.lit(0.0)).alias(names[i])

    scaled = [standard(i) for i in range(len(names))]
    examples = join_groups(training, spread, ["model"]).select(
        "model", "positive", F.when(F.col("positive"), 0.5 / F.col("n_pos")).otherwise(0.5 / F.col("n_neg")).alias("share"),
        *scaled)
    weights = fit_logistic_models(examples, names)
    margin = _plus([F.get("weights", F.lit(0)), *[F.get("weights", F.lit(i + 1)) * F.col(n) for i, n in enumerate(names)]])
    scored = (join_groups(cells, spread.join(weights, "model"), ["model"]).select("model", "well", "weights", *scaled)
              .groupBy("model", "well").agg(F.count("*").alias("n_cells"), F.avg(1 / (1 + F.exp(-margin))).alias("mean_score")))
    return links.select("link_id", "model").join(scored, "model").select(
        "link_id", plate_row(F.col("well")).alias("plate_row"), plate_col(F.col("well")).alias("plate_col"), "n_cells",
        "mean_score")


def treatment_profiles(job_files: DataFrame, stored_files: DataFrame, labels: DataFrame, well_means: DataFrame) -> DataFrame:
    """Per job, well label and channel: how far the wells' mean intensities lie from the negative controls of their plate.

    ``labels`` is ``resolve_labels``, ``well_means`` is ``well_channel_means``. A well's distance is
    counted in robust deviations of its plate's negative controls, and ``median_z``
    is the median over all wells of the job with that label. Plates whose controls
    do not vary say nothing about a channel. Groups hold wells, never cells.
    """
    links = job_files.select("link_id", "job_id", "file_id").join(stored_files.select("file_id"), "file_id", "left_semi")
    wells = links.join(labels.select("link_id", "plate_row", "plate_col", "well_label"), "link_id")
    values = materialize(wells.join(well_means, ["file_id", "plate_row", "plate_col"]).select(
        "job_id", "link_id", "well_label", "channel", F.col("mean_value").alias("value")))
    plate = ["link_id", "channel"]
    controls = values.where(control_kind(F.col("well_label")) == "neg")
    centres = controls.groupBy(*plate).agg(F.median("value").alias("centre"))
    spreads = (controls.join(centres, plate).groupBy(*plate, "centre")
               .agg((ROBUST_SCALE * F.median(F.abs(F.col("value") - F.col("centre")))).alias("spread"))
               .where(F.col("spread") > 1e-9 * F.abs("centre")))
    return (values.join(spreads, plate).withColumn("z", (F.col("value") - F.col("centre")) / F.col("spread"))
            .groupBy("job_id", "well_label", "channel").agg(F.count("z").alias("n_wells"), F.median("z").alias("median_z")))
