"""Small numerical fits run inside Spark tasks on bounded per-group inputs.

This module is shipped to executors by value with the jobs that use it, so
executors need nothing of this package installed. Each function receives one
group whose size is bounded by design (a histogram, a few numbers per dose, or one row of
per-file moments), never raw cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

# Least standard deviation of a component of log intensities.
LEAST_SD = 0.05
# Rise of the mean log-likelihood per value, still to be had, below which the fit of two components ends.
SETTLED = 1e-10
# Part of its foreseen gain by which a leap over many rounds may miss it: where rounds draw nearer to each other, and
# where they part, so that a small deviation could lead to another fit.
MISSED, MISSED_PARTING = 0.25, 0.025
# Farthest that a leap may move a parameter.
LONGEST_LEAP = 1.0
# Lowest and highest slope of a dose-response curve.
HILL = (0.5, 4.0)


def _mixture_round(x: np.ndarray, w: np.ndarray, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One round of expectation-maximisation for two normal densities over values ``x`` with weights ``w``.

    ``at`` holds the log odds of the second density, both means and the logs of both
    standard deviations. Returns the mean log-likelihood there, where the round leads,
    and along five independent axes: the slope of the likelihood, the part of the way
    that each round leaves to the next, and the axes themselves.
    """
    (odds, *mu), sd = at[:3], np.exp(at[3:])
    shares = -np.logaddexp(0, [odds, -odds])
    u, v = (x - mu[0]) / sd[0], (x - mu[1]) / sd[1]
    # How the log odds of a value's belonging to the second density change with each parameter.
    change = np.empty((5, len(x)))
    change[0], change[1], change[2], change[3], change[4] = 1.0, -u, v, 1 - u * u, v * v - 1
    heights = shares - at[3:] - 0.5 * math.log(2 * math.pi)
    one, two = heights[0] - 0.5 * u * u, heights[1] - 0.5 * v * v
    less = np.exp(-np.abs(two - one))
    likelihood = float(w @ (np.maximum(one, two) + np.log1p(less)))
    larger = 1 / (1 + less)
    first = np.where(two > one, less, 1.0) * larger
    second = np.where(two > one, 1.0, less) * larger
    in_first, in_second = change @ (w * first), change @ (w * second)
    size = np.maximum([in_first[0], in_second[0]], 1e-300)
    shift, wider = np.array([-in_first[1], in_second[2]]), np.array([-in_first[3], in_second[4]])
    moved, least = shift / size, math.log(LEAST_SD)
    width = at[3:] + 0.5 * np.log(np.maximum(1 + wider / size - moved**2, 1e-300))
    plain = np.array([math.log(size[1] / size[0]), *(mu + sd * moved), *np.maximum(width, least)])
    slope = np.array([size[1] - math.exp(shares[1]), *shift, *wider])
    # Curvature if it were known which density each value belongs to, and the part of it that is lost as it is not.
    known = np.maximum([math.exp(shares.sum()), *size, *(2 * size)], 1e-300)
    lost = (change * (w * first * second)) @ change.T
    scale = 1 / np.sqrt(known)
    scale[3:][(at[3:] <= least) & (slope[3:] < 0)] = 0.0  # may not become narrower
    left, axes = np.linalg.eigh(scale[:, None] * lost * scale)
    return likelihood, plain, axes.T @ (scale * slope), left, (scale * np.array([1.0, *sd, 1.0, 1.0]))[:, None] * axes


def mixture_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The two normal densities that the log intensities of each file and channel mix, and where they are best split.

    A row holds ``file_id``, ``channel``, the numbers ``counts`` and ``sums`` of its
    bins, and the ``low`` and ``high`` end of its logs. With fewer than two distinct
    logs the parameters are null.
    """
    names = ["weight_dim", "weight_bright", "mean_dim", "mean_bright", "sd_dim", "sd_bright", "log_threshold", "threshold"]
    for batch in batches:
        rows = [(r.file_id, r.channel, int(r.counts.sum()), *([np.nan] * len(names) if r.low == r.high else _mixture(r.counts, r.sums)))
                for r in batch.itertuples(index=False)]
        yield pd.DataFrame(rows, columns=["file_id", "channel", "n", *names])


def _mixture(counts: np.ndarray, sums: np.ndarray) -> list[float]:
    """Two normal densities fitted by expectation-maximisation to binned values, and the threshold between them.

    The fit starts from the lower and the upper half of the values, follows the
    rounds in leaps, and runs until the mean log-likelihood per value can rise by less
    than ``SETTLED`` in all further rounds together. Standard deviations are at least
    ``LEAST_SD``. The threshold is where the weighted densities cross between the
    means, or the middle of the means if they do not cross there.
    """
    x = sums / counts
    order = np.argsort(x)
    x, w = x[order], counts[order] / counts.sum()
    lower = np.clip(0.5 - (np.cumsum(w) - w), 0, w)  # part of each bin in the lower half
    halves = np.stack([lower, w - lower])
    size = halves.sum(axis=1)
    mu = halves @ x / size
    sd = np.sqrt((halves * (x - mu[:, None]) ** 2).sum(axis=1) / size)
    at = np.array([math.log(size[1] / size[0]), *mu, *np.log(np.maximum(sd, LEAST_SD))])
    now, rounds, settled = _mixture_round(x, w, at), 1.0, False
    while not settled:
        likelihood, plain, slope, left, axes = now
        # Each round leaves a steady part of the way along an axis to the next one, which tells where many rounds lead
        # and what they gain. Only while that comes true are more rounds taken at once, so the fit stays on their path.
        closed = np.where(np.abs(1 - left) < 1e-12, 1e-12, 1 - left)
        settled = bool(0.5 * slope**2 @ (1 / np.abs(closed)) < SETTLED)
        part = closed > 0 if settled else -np.expm1(rounds * np.log(np.maximum(1 - closed, 1e-300)))
        way = part * slope / closed
        gain, leap = float(slope @ way - 0.5 * closed @ way**2), axes @ way
        single = rounds == 1 and not settled
        if not single and np.abs(leap).max() > LONGEST_LEAP:
            rounds = max(rounds / 4, 1.0)
            continue
        to = plain if single else at + leap
        to[3:] = np.maximum(to[3:], math.log(LEAST_SD))
        beyond = _mixture_round(x, w, to)
        foreseen = abs(beyond[0] - likelihood - gain) <= (MISSED if left[-1] < 1 else MISSED_PARTING) * gain + 1e-13
        if single or foreseen:
            at, now = to, beyond
        rounds = rounds * 2 if foreseen else max(rounds / 4, 1.0)
    pi = np.exp(-np.logaddexp(0, [at[0], -at[0]]))
    mu, sd = at[1:3], np.exp(at[3:])
    lo, hi = (0, 1) if mu[0] <= mu[1] else (1, 0)
    # Crossing of the two weighted densities: a x^2 + b x + c = 0.
    a = 1 / (2 * sd[lo] ** 2) - 1 / (2 * sd[hi] ** 2)
    b = mu[hi] / sd[hi] ** 2 - mu[lo] / sd[lo] ** 2
    c = (mu[lo] ** 2 / (2 * sd[lo] ** 2) - mu[hi] ** 2 / (2 * sd[hi] ** 2)
         + math.log((pi[hi] * sd[lo]) / (pi[lo] * sd[hi])))
    roots = [-c / b] if abs(a) < 1e-12 and b != 0 else (
        [(-b + s * math.sqrt(b * b - 4 * a * c)) / (2 * a) for s in (1, -1)] if b * b - 4 * a * c >= 0 and a != 0 else [])
    between = [r for r in roots if mu[lo] <= r <= mu[hi]]
    cut = between[0] if between else (mu[lo] + mu[hi]) / 2
    return [float(v) for v in (pi[lo], pi[hi], mu[lo], mu[hi], sd[lo], sd[hi], cut, math.exp(cut))]


def newton_steps(batches: Iterator[pd.DataFrame], ridge: float, tolerance: float) -> Iterator[pd.DataFrame]:
    """Judge the last step of each logistic model and choose the next one.

    A row holds a model's ``weights`` with their ``loss``, ``gradient`` and
    ``curvature`` (lower triangle by rows) over its examples, without the ridge
    term, and the ``best`` weights so far. If the loss has not risen, the weights
    become the best ones and Newton's method gives the next step; otherwise half
    of the last step is tried. A model has settled when no component of its
    gradient is above ``tolerance`` or the step no longer changes its weights.
    """
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            w = np.array(r.weights)
            penalty = np.full(len(w), 2 * ridge)
            penalty[0] = 0.0
            loss = r.loss + 0.5 * penalty @ w**2
            best, best_loss = r.best, r.best_loss
            if best is None or loss <= best_loss + 1e-13:
                best, best_loss = w, loss
                slope = np.array(r.gradient) + penalty * w
                bend = np.zeros((len(w), len(w)))
                bend[np.tril_indices(len(w))] = r.curvature
                bend = bend + np.tril(bend, -1).T + np.diag(penalty + 1e-12)
                step, settled = -np.linalg.solve(bend, slope), bool(np.abs(slope).max() <= tolerance)
            else:
                step, settled = np.array(r.step) / 2, False
            best = np.array(best)
            settled = settled or bool((np.abs(step) <= 1e-14 * (1 + np.abs(best))).all())
            rows.append((r.model, list(best + step), list(best), best_loss, list(step), settled))
        yield pd.DataFrame(rows, columns=["model", "weights", "best", "best_loss", "step", "settled"])


def _dose_error(doses: pd.DataFrame, hill: np.ndarray, ec50: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squared error of the mean responses, with the ``bottom`` and ``top`` in 0..100 that make it smallest.

    ``hill`` and ``ec50`` are arrays of one shape. For a given shape of the curve
    the error is a convex quadratic in both levels, so its smallest value lies
    inside the square or on one of its four edges.
    """
    d, n, y = (doses[c].to_numpy(dtype=float) for c in ("dose", "n", "mean"))
    u = 1 / (1 + (ec50[..., None] / d) ** hill[..., None])
    v = 1 - u
    uu, vv, uv, uy, vy = (a @ n for a in (u * u, v * v, u * v, u * y, v * y))
    yy = n @ (y * y)

    def error(bottom, top):
        return yy + bottom**2 * vv + top**2 * uu + 2 * (bottom * top * uv - bottom * vy - top * uy)

    def ratio(a, b):
        return np.clip(np.divide(a, b, out=np.zeros_like(a), where=b > 1e-12), 0, 100)

    det = uu * vv - uv * uv
    inside = det > 1e-9 * uu * vv
    safe = np.where(inside, det, 1.0)
    bottom, top = (vy * uu - uy * uv) / safe, (uy * vv - vy * uv) / safe
    inside &= (bottom >= 0) & (bottom <= 100) & (top >= 0) & (top <= 100)
    options = [(np.where(inside, bottom, 0.0), np.where(inside, top, 0.0))]
    for edge in (0.0, 100.0):
        level = np.full_like(uu, edge)
        options += [(level, ratio(uy - edge * uv, uu)), (ratio(vy - edge * uv, vv), level)]
    errors = np.stack([error(b, t) for b, t in options])
    best = errors.argmin(axis=0)[None]
    pick = lambda i: np.take_along_axis(np.stack([o[i] for o in options]), best, 0)[0]
    return np.take_along_axis(errors, best, 0)[0], pick(0), pick(1)


def dose_curve(doses: pd.DataFrame, least_doses: int) -> pd.DataFrame:
    """The best dose-response curve of one job and compound from ``n``, ``mean`` and ``within`` per dose.

    The levels follow from slope and half-maximal dose, so only these two are
    searched: first on a grid, then from the best grid point between each two
    neighbouring doses, since a steep curve can have a lowest error in each gap.
    """
    out = {"job_id": doses["job_id"].iloc[0], "row_label": doses["row_label"].iloc[0], "n_wells": int(doses["n"].sum()),
           "n_doses": len(doses)}
    names = ["bottom", "top", "ec50", "hill", "rss"]
    if len(doses) < least_doses:
        return pd.DataFrame(columns=[*out, *names])
    doses = doses.sort_values("dose")
    d, n, y = (doses[c].to_numpy(dtype=float) for c in ("dose", "n", "mean"))
    marks, slopes = np.log(d), np.linspace(math.log(HILL[0]), math.log(HILL[1]), 25)
    best = (np.inf,)
    for low, high in zip(marks[:-1], marks[1:], strict=True):
        at, size = None, np.array([high - low, slopes[-1] - slopes[0]]) / 2
        centre = np.array([(low + high) / 2, (slopes[0] + slopes[-1]) / 2])
        while size.max() > 1e-7:
            steps = np.linspace(-1, 1, 25 if at is None else 7)
            e, h = np.meshgrid(np.clip(centre[0] + size[0] * steps, low, high),
                               np.clip(centre[1] + size[1] * steps, slopes[0], slopes[-1]))
            errors, bottom, top = _dose_error(doses, np.exp(h), np.exp(e))
            i = np.unravel_index(errors.argmin(), errors.shape)
            at = (errors[i], bottom[i], top[i], e[i], h[i])
            centre, size = np.array([e[i], h[i]]), size * (0.12 if len(steps) > 7 else 0.5)
        best = min(best, at)
    _, bottom, top, e, h = best
    ec50, hill = float(np.clip(np.exp(e), d[0], d[-1])), float(np.clip(np.exp(h), *HILL))
    curve = bottom + (top - bottom) / (1 + (ec50 / d) ** hill)
    rss = float((doses["within"] + n * (y - curve) ** 2).sum())
    return pd.DataFrame([out | dict(zip(names, (float(bottom), float(top), ec50, hill, rss), strict=True))])


def principal_axes(group: pd.DataFrame) -> pd.DataFrame:
    """Leading principal axes of one file's standardised channels from its moment row.

    Input: ``file_id``, ``channels`` (present channel names), ``corr`` (the
    correlation matrix, row-major) and ``k``. Output: one row per component
    with its loadings and explained variance ratio. Each axis is signed so its
    largest loading is positive.
    """
    row = group.iloc[0]
    names = list(row["channels"])
    m = len(names)
    k = int(row["k"])
    corr = np.asarray(row["corr"], dtype=float).reshape(m, m)
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    total = values.sum() if values.sum() > 0 else 1.0
    rows = []
    for i in range(min(k, m)):
        v = vectors[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        rows.append({"file_id": row["file_id"], "component": i + 1, "channels": names,
                     "loadings": [float(x) for x in v], "explained": float(max(values[i], 0.0) / total)})
    return pd.DataFrame(rows, columns=["file_id", "component", "channels", "loadings", "explained"])


def settled_centres(cells: pd.DataFrame, columns: list[str], k: int) -> pd.DataFrame:
    """K-means centres of one file's sampled cells, started from the ``k`` cells with the smallest ``_key``."""
    x = cells.sort_values(["_key", "line_no"])[columns].to_numpy(dtype=float)
    centres, before = x[:k].copy(), None
    across, clusters = np.ascontiguousarray(x.T), np.arange(len(centres))[:, None]
    while True:
        # The squared distance to each centre, less the part that is the same for all centres.
        nearest = ((centres**2).sum(axis=1)[:, None] - 2 * (centres @ across)).argmin(axis=0)
        if before is not None and (nearest == before).all():
            break
        before = nearest
        inside = (nearest == clusters).astype(float)
        sizes = inside.sum(axis=1)
        centres[sizes > 0] = (inside @ x)[sizes > 0] / sizes[sizes > 0, None]
    out = pd.DataFrame(centres, columns=columns)
    out.insert(0, "cluster", np.arange(len(centres), dtype=np.int32))
    out.insert(0, "file_id", cells["file_id"].iloc[0])
    return out


def largest_gaps(rows: pd.DataFrame) -> pd.DataFrame:
    """Largest difference of running shares, times both sizes, of each file and its ``others`` within one range of values.

    A file has a row per part of its values: ``held`` are those inside the range,
    ``before`` counts those below it and ``size`` all of them.
    """
    files = {}
    for file_id, parts in rows.groupby("file_id"):
        held = np.sort(np.concatenate(parts["held"].to_numpy()))
        before = int(parts["before"].sum())
        # Of equal values the last one counts, as they are passed together.
        upto = before + np.searchsorted(held, held, "right")
        files[file_id] = held, before, upto, int(parts["size"].sum()), parts["others"].iloc[0]
    out = []
    for a, (held_a, before_a, upto_a, size_a, others) in files.items():
        for b in others if others is not None else ():
            if b in files:
                held_b, before_b, upto_b, size_b, _ = files[b]
                at_a = size_b * upto_a - size_a * (before_b + np.searchsorted(held_b, held_a, "right"))
                at_b = size_b * (before_a + np.searchsorted(held_a, held_b, "right")) - size_a * upto_b
                start = abs(size_b * before_a - size_a * before_b)
                out.append((a, b, size_a, size_b, max(start, np.abs(at_a).max(initial=0), np.abs(at_b).max(initial=0))))
    found = pd.DataFrame(out, columns=["file_a", "file_b", "size_a", "size_b", "gap"])
    found.insert(2, "channel", rows["channel"].iloc[0])
    return found
