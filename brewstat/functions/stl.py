"""Seasonal-trend decomposition by LOESS (STL) and its multi-period form (MSTL), in NumPy.

Follows Cleveland, Cleveland, McRae and Terpenning (1990) for STL and Bandara,
Hyndman and Bergmeir (2021) for MSTL. One call decomposes one series; Spark runs
it per series with ``groupBy(series).applyInPandas``, so a task only ever holds
one series (bounded by the length of the calendar).
"""

from __future__ import annotations

import math

import numpy as np

# Neighbours weighed at once; bounds the memory of a fit.
BLOCK_CELLS = 1 << 20


def _next_odd(x: float) -> int:
    n = int(math.ceil(x))
    return n if n % 2 == 1 else n + 1


def _robust(near: np.ndarray, trust: np.ndarray) -> np.ndarray:
    """Neighbour weights times robustness weights; where no neighbour is trusted, nearness alone counts."""
    w = near * trust
    return np.where(w.sum(axis=-1, keepdims=True) > 0, w, near)


def _loess(y: np.ndarray, x: np.ndarray, at: np.ndarray, span: int, degree: int,
           weights: np.ndarray | None = None) -> np.ndarray:
    """Local polynomial (degree 0 or 1) fit of y(x) at ``at``, tricube neighbour weights.

    ``x`` is an evenly spaced, increasing grid, so the ``span`` nearest neighbours
    of any point form one contiguous window and all points are fitted at once.
    """
    n = len(y)
    q = min(span, n)
    w_rob = np.ones(n) if weights is None else weights
    step = (x[1] - x[0]) if n > 1 else 1.0
    centre = (at - x[0]) / step
    start = np.clip(np.floor(centre - (q - 1) / 2.0 + 0.5).astype(int), 0, n - q)
    idx = start[:, None] + np.arange(q)[None, :]
    xs = x[idx]
    dist = np.abs(xs - at[:, None])
    h = dist.max(axis=1)
    if span > n:
        h = h + (span - n) / 2.0 * step
    h = np.maximum(h, 1e-12)
    u = np.clip(dist / h[:, None], 0, 1)
    w = _robust((1 - u ** 3) ** 3, w_rob[idx])
    sw = w.sum(axis=1)
    ys = y[idx]
    with np.errstate(invalid="ignore", divide="ignore"):
        ym = (w * ys).sum(axis=1) / sw
        if degree == 0:
            return ym
        xm = (w * xs).sum(axis=1) / sw
        dx = xs - xm[:, None]
        sxx = (w * dx * dx).sum(axis=1)
        sxy = (w * dx * (ys - ym[:, None])).sum(axis=1)
        slope = np.where(sxx > 1e-12 * sw, sxy / np.where(sxx > 0, sxx, 1.0), 0.0)
        return ym + slope * (at - xm)


def _smooth(y: np.ndarray, span: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Local linear fit at every point of an evenly spaced series.

    A wide span gives a smooth curve, so it is fitted at about a hundred points per span and
    interpolated between them. Memory then grows with the length of the series, not with its product with the span.
    """
    pos = np.arange(len(y), dtype=float)
    jump = max(1, span // 100)
    at = pos if jump == 1 else np.unique(np.append(pos[::jump], pos[-1]))
    size = max(1, BLOCK_CELLS // min(span, len(y)))
    fit = np.concatenate([_loess(y, pos, at[i:i + size], span, 1, weights) for i in range(0, len(at), size)])
    return fit if jump == 1 else np.interp(pos, at, fit)


def _cycle_subseries(y: np.ndarray, weights: np.ndarray, period: int, span: int, degree: int) -> np.ndarray:
    """Smooth each cycle-subseries and extend it one point on either side (length n + 2 * period).

    Subseries of equal length share their neighbour windows, so they are fitted
    together as rows of one array (there are at most two lengths).
    """
    n = len(y)
    cycle = np.empty(n + 2 * period)
    lengths = {}
    for k in range(period):
        lengths.setdefault(len(range(k, n, period)), []).append(k)
    for m, ks in lengths.items():
        rows = np.array([np.arange(k, n, period) for k in ks])
        fits = _loess_rows(y[rows], weights[rows], span, degree)
        for k, fit in zip(ks, fits):
            cycle[k::period] = fit
    return cycle


def _loess_rows(ys: np.ndarray, ws: np.ndarray, span: int, degree: int) -> np.ndarray:
    """Fit every row of ``ys`` at positions -1..m on the grid 0..m-1 (see :func:`_loess`)."""
    m = ys.shape[1]
    x = np.arange(m, dtype=float)
    at = np.arange(-1, m + 1, dtype=float)
    q = min(span, m)
    start = np.clip(np.floor(at - (q - 1) / 2.0 + 0.5).astype(int), 0, m - q)
    idx = start[:, None] + np.arange(q)[None, :]
    xs = x[idx]
    dist = np.abs(xs - at[:, None])
    h = dist.max(axis=1)
    if span > m:
        h = h + (span - m) / 2.0
    h = np.maximum(h, 1e-12)
    tri = (1 - np.clip(dist / h[:, None], 0, 1) ** 3) ** 3
    w = _robust(tri[None, :, :], ws[:, idx])
    yv = ys[:, idx]
    sw = w.sum(axis=2)
    with np.errstate(invalid="ignore", divide="ignore"):
        ym = (w * yv).sum(axis=2) / sw
        if degree == 0:
            return ym
        xm = (w * xs[None]).sum(axis=2) / sw
        dx = xs[None] - xm[:, :, None]
        sxx = (w * dx * dx).sum(axis=2)
        sxy = (w * dx * (yv - ym[:, :, None])).sum(axis=2)
        slope = np.where(sxx > 1e-12 * sw, sxy / np.where(sxx > 0, sxx, 1.0), 0.0)
        return ym + slope * (at[None, :] - xm)


def _moving_average(y: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.insert(y, 0, 0.0))
    return (c[k:] - c[:-k]) / k


def stl(y: np.ndarray, period: int, seasonal: int = 7, robust: bool = True, seasonal_deg: int = 0,
        trend: int | None = None, low_pass: int | None = None, inner: int | None = None,
        outer: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (trend, seasonal, residual) of a gap-free series."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if period < 2 or n < 2 * period:
        raise ValueError("STL needs period >= 2 and at least two full cycles")
    seasonal = _next_odd(max(seasonal, 7))
    trend = trend or _next_odd(1.5 * period / (1 - 1.5 / seasonal))
    low_pass = low_pass or _next_odd(period + 1)
    inner = inner or (2 if robust else 5)
    outer = outer if outer is not None else (15 if robust else 0)
    t = np.zeros(n)
    s = np.zeros(n)
    rw = np.ones(n)
    for _ in range(outer + 1):
        for _ in range(inner):
            detrended = y - t
            cycle = _cycle_subseries(detrended, rw, period, seasonal, seasonal_deg)
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            low = _smooth(low, low_pass)
            s = cycle[period: period + n] - low
            t = _smooth(y - s, trend, rw)
        if outer == 0:
            break
        r = np.abs(y - s - t)
        h = 6 * np.median(r)
        rw = np.where(h > 0, (1 - np.clip(r / max(h, 1e-12), 0, 1) ** 2) ** 2, 1.0)
    return t, s, y - t - s


def mstl(y: np.ndarray, periods: list[int], rounds: int = 2, robust: bool = True
         ) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray, list[int]]:
    """Return (trend, {period: seasonal}, residual, periods used).

    Periods with fewer than two full cycles are dropped; with one left this is STL.
    """
    y = np.asarray(y, dtype=float)
    used = sorted(p for p in set(periods) if p >= 2 and len(y) >= 2 * p)
    if not used:
        raise ValueError("no usable period")
    if len(used) == 1:
        t, s, r = stl(y, used[0], robust=robust)
        return t, {used[0]: s}, r, used
    seasonals = {p: np.zeros(len(y)) for p in used}
    deseason = y.copy()
    t = np.zeros(len(y))
    for _ in range(rounds):
        for i, p in enumerate(used):
            deseason = deseason + seasonals[p]
            t, s, _ = stl(deseason, p, seasonal=7 + 4 * (i + 1), robust=robust, seasonal_deg=1)
            seasonals[p] = s
            deseason = deseason - s
    resid = y - t - sum(seasonals.values())
    return t, seasonals, resid, used
