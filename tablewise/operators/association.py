"""Phi-k association between a target and mixed-type features.

phi-k (Baak, Koopman, Snoek and Klous, 2020) turns the chi-square of a
contingency table into a correlation-like number in [0, 1]: it finds the
correlation of a bivariate normal which, cut into the same table shape with
the same marginals, gives the observed chi-square once the noise pedestal of
an independent table is accounted for.

The contingency counts are an ordinary Spark aggregate (the only step that
grows with the data); the solve for each feature runs on its small table in
``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.joins import attach_one_row

_SQRT2 = np.sqrt(2.0)


def _erf(x: np.ndarray) -> np.ndarray:
    # Abramowitz and Stegun 7.1.26; absolute error below 1.5e-7.
    sign = np.sign(x)
    a = np.abs(x)
    t = 1.0 / (1.0 + 0.3275911 * a)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027
                                                                         + t * 1.061405429))))
    return sign * (1.0 - poly * np.exp(-a * a))


def norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(np.asarray(x, dtype=float) / _SQRT2))


def _bvn_cdf(h: np.ndarray, k: np.ndarray, rho: float, grid: int = 4000) -> np.ndarray:
    """P(X <= h_i, Y <= k_j) for a standard bivariate normal, as a matrix."""
    hf = np.clip(h, -9, 9)
    kf = np.clip(k, -9, 9)
    s = np.sqrt(max(1.0 - rho * rho, 1e-12))
    out = np.empty((len(h), len(k)))
    for i, hi in enumerate(hf):
        x = np.linspace(-9.0, hi, grid)
        phi = np.exp(-0.5 * x * x) / np.sqrt(2 * np.pi)
        inner = norm_cdf((kf[None, :] - rho * x[:, None]) / s)
        out[i] = np.trapezoid(phi[:, None] * inner, x, axis=0)
    return out


def _binned_normal(rho: float, rows: int, columns: int) -> np.ndarray:
    """Cell probabilities of a bivariate normal in equal bins over [-5, 5] on both axes."""
    xe, ye = np.linspace(-5, 5, rows + 1), np.linspace(-5, 5, columns + 1)
    if rho >= 1.0:
        c = np.minimum(norm_cdf(xe)[:, None], norm_cdf(ye)[None, :])
    else:
        c = _bvn_cdf(xe, ye, rho)
    cells = np.clip(c[1:, 1:] - c[:-1, 1:] - c[1:, :-1] + c[:-1, :-1], 0.0, None)
    return cells / cells.sum()


def _chi2(table: np.ndarray) -> float:
    n = table.sum()
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / n
    mask = expected > 0
    return float((((table - expected) ** 2)[mask] / expected[mask]).sum())


def phik_from_table(table: np.ndarray) -> tuple[float, float]:
    """phi-k and chi-square of a contingency table (rows x columns of counts).

    Returns NaN for phi-k when either variable has a single level.
    """
    t = np.asarray(table, dtype=float)
    t = t[t.sum(axis=1) > 0][:, t.sum(axis=0) > 0]
    r, k = t.shape
    if r < 2 or k < 2:
        return float("nan"), 0.0
    n = t.sum()
    chi2 = _chi2(t)
    pedestal = float((r - 1) * (k - 1))
    chi2_max = n * min(r - 1, k - 1)
    if chi2 <= pedestal:
        return 0.0, chi2
    if chi2 >= chi2_max:
        return 1.0, chi2
    # The normal's chi-square, rescaled to run from the pedestal to the maximum.
    full = _chi2(_binned_normal(1.0, r, k))

    def theory(rho: float) -> float:
        return pedestal + (chi2_max - pedestal) * _chi2(_binned_normal(rho, r, k)) / full

    lo, hi = 0.0, 1.0
    for _ in range(30):
        mid = (lo + hi) / 2
        if theory(mid) < chi2:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2, chi2


def _solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
    table = pdf.pivot_table(index="a", columns="b", values="n", aggfunc="sum", fill_value=0)
    phik, chi2 = phik_from_table(table.to_numpy())
    return pd.DataFrame({
        "feature": [pdf["feature"].iloc[0]], "phik": [None if np.isnan(phik) else phik],
        "chi2": [chi2], "n": [int(pdf["n"].sum())],
        "levels_target": [int(table.shape[0])], "levels_feature": [int(table.shape[1])]})


def _levelled(df: DataFrame, cols: Sequence[str], numeric: Mapping[str, bool], bins: int):
    """``df`` with each column turned into a text level; numbers into equal-width bins."""
    nums = [c for c in cols if numeric.get(c)]
    work = df.select(*cols)
    if nums:
        bounds = df.agg(*[F.min(c).cast("double").alias(f"__min_{c}") for c in nums],
                        *[F.max(c).cast("double").alias(f"__max_{c}") for c in nums])
        work = attach_one_row(work, bounds)

    def level(c: str):
        if not numeric.get(c):
            return F.col(c).cast("string")
        w = (F.col(f"__max_{c}") - F.col(f"__min_{c}")) / bins
        idx = F.when(w > 0, F.least(F.floor((F.col(c) - F.col(f"__min_{c}")) / w),
                                    F.lit(bins - 1))).otherwise(F.lit(0))
        return F.when(F.col(c).isNotNull(), idx.cast("int").cast("string"))

    return work.select(*[level(c).alias(c) for c in cols])


def _solve(counts: DataFrame) -> DataFrame:
    schema = ("feature string, phik double, chi2 double, n long, levels_target int, "
              "levels_feature int")
    return counts.groupBy("feature").applyInPandas(_solve_group, schema)


def phik_against(df: DataFrame, target: str, features: Sequence[str],
                 numeric: Mapping[str, bool], bins: int = 10) -> DataFrame:
    """phi-k of ``target`` with each feature; numeric columns use equal-width bins.

    Rows where the target or the feature is NULL are left out of that pair.
    """
    work = _levelled(df, [target, *features], numeric, bins)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("b")) for f in features])
    long = work.select(F.col(target).alias("a"), F.explode(pairs).alias("p")).select(
        "p.feature", "a", "p.b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    counts = long.groupBy("feature", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    return _solve(counts)


def phik_matrix(df: DataFrame, columns: Sequence[str], numeric: Mapping[str, bool],
                bins: int = 10) -> DataFrame:
    """phi-k of every pair of ``columns`` (``col_a < col_b`` in the given order).

    Each row contributes one cell per column pair, a number fixed by the
    column list, and the cells are counted in one aggregate.
    """
    cols = list(columns)
    work = _levelled(df, cols, numeric, bins)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    cells = F.array(*[F.struct(F.lit(f"{a}\u0000{b}").alias("feature"), F.col(a).alias("a"),
                               F.col(b).alias("b")) for a, b in pairs])
    long = work.select(F.explode(cells).alias("c")).select("c.*").where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    counts = long.groupBy("feature", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    solved = _solve(counts)
    parts = F.split(F.col("feature"), "\u0000")
    return solved.select(parts[0].alias("col_a"), parts[1].alias("col_b"), "phik", "chi2", "n")
