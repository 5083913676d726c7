"""Thresholds and gating: which cells pass, and per-well summaries of that.

A job file (a ``job_files`` link) carries a ``;``-joined threshold per channel
of its stored file, by position. Gating is inclusive (``value >= threshold``)
and ANDs all gated channels. If no threshold is above 0 nothing is filtered,
not even NULL values; otherwise zero thresholds apply too, and NULL or NaN
values fail.

Thresholds live on the small link table. They are turned into one threshold
column per channel on that table, so the join to the cell table carries a few
numbers per link and the gate is a plain column comparison inside generated
code, with no map lookups per cell.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.columns import channel_columns, is_decimal, percent, qcol
from platelens.functions.joins import broadcast_if_small
from platelens.operators.cells import LINE_BLOCK, distinct_cells, line_block, line_set
from platelens.operators.wells import densify

DEFAULT_GATE = {"nanog": 500.0, "ki67": 1000.0}
DEFAULT_RETHRESHOLD = {"NANOG": 500.0, "KI67": 1000.0, "DAPI": 0.0}
DEFAULT_SWEEP = (0.0, 250.0, 500.0, 1000.0, 2000.0, 4000.0, 8000.0)


def _items(text: Column) -> Column:
    return F.split(text, ";", -1)


def resolved_links(job_files: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Links whose file is stored and whose threshold list is not longer than its channels.

    Adds ``resolved``: per channel position a struct of ``position``,
    ``channel`` (as stored), ``threshold`` and ``defaulted``. Null text is 0
    everywhere; an empty or non-numeric item is 0 and flagged; channels past
    the end of a short list are ungated (NULL).
    """
    links = job_files.join(stored_files.select("file_id", "channels"), "file_id")
    text = F.col("thresholds")
    items = _items(text)

    def entry(channel: Column, i: Column) -> Column:
        item = F.get(items, i)
        threshold = (F.when(text.isNull(), F.lit(0.0))
                     .when(i >= F.size(items), F.lit(None).cast("double"))
                     .when(is_decimal(item), item.try_cast("double"))
                     .otherwise(F.lit(0.0)))
        defaulted = text.isNull() | ((i < F.size(items)) & ~F.coalesce(is_decimal(item), F.lit(False)))
        return F.struct(i.cast("int").alias("position"), channel.alias("channel"),
                        threshold.alias("threshold"), defaulted.alias("defaulted"))

    too_long = text.isNotNull() & (F.size(items) > F.size("channels"))
    return links.where(~too_long).withColumn("resolved", F.transform("channels", entry))


def resolve_thresholds(job_files: DataFrame, stored_files: DataFrame) -> DataFrame:
    """One row per resolvable link and channel position with its threshold and whether it was defaulted."""
    return (resolved_links(job_files, stored_files)
            .select("link_id", F.explode("resolved").alias("r"))
            .select("link_id", "r.position", "r.channel", "r.threshold", "r.defaulted"))


def _named(name: str):
    """Predicate for thresholds of one channel; a factory, since array functions read extra lambda parameters as indexes."""
    return lambda s: (F.lower(s["channel"]) == name) & s["threshold"].isNotNull()


def gate_columns(resolved: Column, channels: Sequence[str]) -> list[Column]:
    """From an array of (channel, threshold) structs, one threshold column per cell channel plus two flags.

    ``_t_<channel>`` is the channel's threshold (the strictest if a name
    repeats), ``_gate_on`` says whether any threshold is above 0, and
    ``_gate_unknown`` whether a gated channel has no cell column.
    """
    lowered = [c.lower() for c in channels]
    cols = []
    for c in channels:
        gated = F.filter(resolved, _named(c.lower()))
        cols.append(F.array_max(F.transform(gated, lambda s: s["threshold"])).alias(f"_t_{c}"))
    cols.append(F.coalesce(F.exists(resolved, lambda s: F.coalesce(s["threshold"] > 0, F.lit(False))),
                           F.lit(False)).alias("_gate_on"))
    known = F.array(*[F.lit(c) for c in lowered]) if lowered else F.array().cast("array<string>")
    cols.append(F.coalesce(F.exists(resolved, lambda s: s["threshold"].isNotNull()
                                    & ~F.array_contains(known, F.lower(s["channel"]))),
                           F.lit(False)).alias("_gate_unknown"))
    return cols


def is_positive(channels: Sequence[str]) -> Column:
    """The gate over a cell row joined to its link's threshold columns."""
    passes = F.lit(True)
    for c in channels:
        t = F.col(f"_t_{c}")
        v = qcol(c)
        passes = passes & (t.isNull() | F.coalesce((v >= t) & ~F.isnan(v), F.lit(False)))
    return ~F.col("_gate_on") | (~F.col("_gate_unknown") & passes)


def link_gates(job_files: DataFrame, stored_files: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Per resolvable link: ``link_id``, ``file_id`` and its gate columns from the stored thresholds."""
    links = resolved_links(job_files, stored_files)
    return links.select("link_id", "file_id", *gate_columns(F.col("resolved"), channels))


def override_gates(job_files: DataFrame, stored_files: DataFrame, channels: Sequence[str],
                   thresholds: Mapping[str, float]) -> DataFrame:
    """Per link with a stored file: gate columns from run-time thresholds by channel name (any case).

    A channel of the file that is in the map is gated by its value; others are ungated.
    """
    lookup = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k.lower()), F.lit(float(v)))]) \
        if thresholds else F.create_map().cast("map<string,double>")
    links = job_files.join(stored_files.select("file_id", "channels"), "file_id")
    resolved = F.transform("channels", lambda c: F.struct(
        c.alias("channel"), F.try_element_at(lookup, F.lower(c)).cast("double").alias("threshold")))
    return links.select("link_id", "file_id", *gate_columns(resolved, channels))


def gated_lines(cell_data: DataFrame, gates: DataFrame, link_bound: DataFrame | None = None) -> DataFrame:
    """Each link's cells by verdict under that link's gate, as sets of lines (``line_set``).

    One row per ``link_id``, ``file_id``, ``well`` and block of neighbouring lines, with ``_passed`` and ``_failed``.
    Cells are gated as they are read and no measurement is exchanged. The gate table is broadcast when its size,
    or that of ``link_bound`` (a table with at least as many rows), is within bounds.
    """
    channels, line = channel_columns(cell_data), F.col("line_no")
    return (cell_data.join(broadcast_if_small(gates, bound=link_bound), "file_id")
            .select("link_id", "file_id", "line_no", "well", is_positive(channels).alias("_is"))
            .groupBy("link_id", "file_id", "well", line_block(line).alias("_block"))
            .agg(line_set(line, F.col("_is")).alias("_passed"), line_set(line, ~F.col("_is")).alias("_failed")))


def gate_cells(cell_data: DataFrame, gates: DataFrame, keep_columns: bool = False,
               link_bound: DataFrame | None = None) -> DataFrame:
    """Each link's cells (once per line) with ``is_positive`` under that link's gate.

    With ``keep_columns`` every cell column is kept, else only the keys and
    the well, which come from ``gated_lines``.
    """
    if keep_columns:
        channels = channel_columns(cell_data)
        return (distinct_cells(cell_data).join(broadcast_if_small(gates, bound=link_bound), "file_id")
                .select("link_id", *[qcol(c) for c in cell_data.columns], is_positive(channels).alias("is_positive")))
    verdicts = F.array(F.struct(F.lit(True).alias("is_positive"), F.col("_passed").alias("_lines")),
                       F.struct(F.lit(False).alias("is_positive"), F.col("_failed").alias("_lines")))
    line_no = (F.col("_block") * LINE_BLOCK + F.col("_i")).cast(cell_data.schema["line_no"].dataType)
    return (gated_lines(cell_data, gates, link_bound)
            .select("link_id", "file_id", "well", "_block", F.inline(verdicts)).where("_lines != 0")
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(LINE_BLOCK - 1))).alias("_i"))
            .where(F.call_function("shiftright", "_lines", "_i").bitwiseAND(F.lit(1)) == 1)
            .select("link_id", "file_id", line_no.alias("line_no"), "well", "is_positive"))


def gate_by_experiment(job_files: DataFrame, stored_files: DataFrame, cell_data: DataFrame,
                       link_bound: DataFrame | None = None) -> DataFrame:
    """Every cell of every job file, marked positive or not under the link's own stored thresholds.

    ``link_bound`` is an optional table with at least as many rows as
    ``job_files``, counted instead of it to size the gate table.
    """
    gates = link_gates(job_files, stored_files, channel_columns(cell_data))
    return gate_cells(cell_data, gates, link_bound=job_files if link_bound is None else link_bound)


def summarize_wells(gated: DataFrame) -> DataFrame:
    """Per link and grid well: all cells, positive cells and percentage, from ``gated_lines``."""
    passed, failed = F.bit_count("_passed"), F.bit_count("_failed")
    per_well = gated.groupBy("link_id", "well").agg(F.sum(passed + failed).alias("n_cells"), F.sum(passed).alias("n_positive"))
    dense = densify(per_well, ["link_id"], ["n_cells", "n_positive"])
    return dense.withColumn("pct_positive", percent(F.col("n_positive"), F.col("n_cells")))


def well_summary(job_files: DataFrame, stored_files: DataFrame, cell_data: DataFrame,
                 link_bound: DataFrame | None = None) -> DataFrame:
    """Per job file and grid well: cells, positive cells and percentage positive under stored thresholds.

    Plan: one scan of the cell table, a join to the small per-link gate table,
    sets of lines per link, well and verdict that drop copies, their sizes per
    link and well, then the grid per link. ``link_bound`` is as in ``gate_by_experiment``.
    """
    gates = link_gates(job_files, stored_files, channel_columns(cell_data))
    return summarize_wells(gated_lines(cell_data, gates, job_files if link_bound is None else link_bound))


def rethreshold_experiments(job_files: DataFrame, stored_files: DataFrame, cell_data: DataFrame,
                            thresholds: Mapping[str, float] = DEFAULT_RETHRESHOLD) -> DataFrame:
    """Every job file's well summary under thresholds given at run time; stored thresholds are untouched."""
    gates = override_gates(job_files, stored_files, channel_columns(cell_data), thresholds)
    return summarize_wells(gated_lines(cell_data, gates, link_bound=job_files))


def threshold_gate(cell_data: DataFrame, thresholds: Mapping[str, float] = DEFAULT_GATE) -> DataFrame:
    """Keys ``(file_id, line_no)`` of the cells passing every threshold, given by channel column name.

    The filter sits below the de-duplication, so it reaches the Parquet scan.
    """
    by_column = {c.lower(): c for c in channel_columns(cell_data)}
    keys = cell_data.select("file_id", "line_no", *[qcol(c) for c in by_column.values()])
    if thresholds and any(float(t) != 0.0 for t in thresholds.values()):
        cond = F.lit(True)
        for name, t in thresholds.items():
            column = by_column.get(name.lower())
            if column is None:
                cond = F.lit(False)
                continue
            v = qcol(column)
            cond = cond & v.isNotNull() & ~F.isnan(v) & (v >= F.lit(float(t)))
        keys = keys.where(cond)
    return keys.select("file_id", "line_no").distinct()


def threshold_sweep(cell_data: DataFrame, channel: str = "ki67",
                    thresholds: Sequence[float] = DEFAULT_SWEEP) -> DataFrame:
    """Percent positive per file, grid well and threshold for a ladder of thresholds on one channel.

    All thresholds are counted in one pass with conditional counts, so the cell
    table is scanned and exchanged once whatever the ladder's length.
    """
    column = {c.lower(): c for c in channel_columns(cell_data)}[channel.lower()]
    v = qcol(column)
    cells = distinct_cells(cell_data.select("file_id", "line_no", "well", v))
    ladder = [float(t) for t in thresholds]
    counts = [F.count(F.lit(1)).alias("n_cells"), F.count(v).alias("_n_values")]
    for i, t in enumerate(ladder):
        counts.append((F.count(F.lit(1)) if t == 0.0 else F.count_if(v >= F.lit(t))).alias(f"_p{i}"))
    per_well = cells.groupBy("file_id", "well").agg(*counts)
    metrics = ["n_cells", "_n_values", *[f"_p{i}" for i in range(len(ladder))]]
    dense = densify(per_well, ["file_id"], metrics)
    with_values = dense.groupBy("file_id").agg(F.sum("_n_values").alias("_file_values")).where("_file_values > 0")
    steps = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"_p{i}").alias("n_positive"))
                      for i, t in enumerate(ladder)])
    return (dense.join(with_values.select("file_id"), "file_id", "left_semi")
            .select("file_id", "plate_row", "plate_col", "n_cells", F.explode(steps).alias("_s"))
            .select("file_id", "plate_row", "plate_col", "_s.threshold", "n_cells", "_s.n_positive",
                    percent(F.col("_s.n_positive"), F.col("n_cells")).alias("pct_positive")))


def threshold_audit(job_files: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Per link: whether its stored thresholds are usable as written, defaulted, short or too long."""
    joined = job_files.join(stored_files.select("file_id", F.col("channels").alias("_channels")), "file_id", "left")
    items = _items(F.col("thresholds"))
    n_channels = F.when(F.col("_channels").isNotNull(), F.size("_channels"))
    n_items = F.when(F.col("thresholds").isNotNull(), F.size(items))
    bad_item = F.exists(items, lambda x: ~is_decimal(x))
    all_zero = F.forall(items, lambda x: F.coalesce(x.try_cast("double") == 0.0, F.lit(False)))
    status = (F.when(F.col("_channels").isNull(), "no_file")
              .when(F.col("thresholds").isNull(), "null")
              .when(n_items > n_channels, "too_long")
              .when(bad_item, "defaulted")
              .when(n_items < n_channels, "short")
              .when(all_zero, "all_zero")
              .otherwise("ok"))
    return joined.select("link_id", n_channels.cast("int").alias("n_channels"),
                         n_items.cast("int").alias("n_items"), status.alias("status"))
