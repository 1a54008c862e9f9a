"""How long things last when some have not ended yet: survival curves and what drives them.

Rows have a whole-number ``day`` that each lasted or was observed for, and
whether it ended then. Rows collapse to sums per group and day before anything
is ordered, so only the calendar, not the data, sets the size of a window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(rows: DataFrame, by: str, day: str = "day", ended: str = "ended") -> DataFrame:
    """Per group and day on which anything ended: rows at risk, rows that ended and the share still there.

    Rows that are still open count as at risk up to the day they were observed to.
    """
    days = rows.groupBy(by, day).agg(F.count(F.lit(1)).alias("held"), F.count_if(ended).alias("removed"))
    from_here = Window.partitionBy(by).orderBy(F.desc(day)).rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("at_risk", F.sum("held").over(from_here)).where("removed > 0")
    so_far = Window.partitionBy(by).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return days.select(by, day, "at_risk", "removed", F.product(1 - F.col("removed") / F.col("at_risk")).over(so_far).alias("still_there"))


def cox_effects(rows: DataFrame, by: str, features: Sequence[str], day: str = "day", ended: str = "ended",
                rounds: int = 50, tolerance: float = 1e-9) -> dict[object, tuple[np.ndarray, np.ndarray] | None]:
    """Coefficients and standard errors of a Cox model with ``features`` for every group.

    Ties share one risk set (Breslow). Newton's method needs a pass over
    ``rows``, which should be a stored table, for each step; a pass brings back
    sums per group and day, so groups and days should be few. A group whose
    likelihood has no single finite maximum gives None.
    """
    p = len(features)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    x = [F.col(f) for f in features]
    ends = {}
    for r in rows.where(ended).groupBy(by).agg(*[F.sum(c).alias(f"x{i}") for i, c in enumerate(x)]).collect():
        ends[r[by]] = np.array(r[1:], float)
    found: dict = {group: None for group in ends}
    open_groups = {group: {"at": np.zeros(p), "next": np.zeros(p), "likelihood": -np.inf} for group in ends if np.isfinite(ends[group]).all()}
    for _ in range(rounds):
        if not open_groups:
            break
        sums = _risk_sums(rows, by, day, ended, x, pairs, {g: s["next"] for g, s in open_groups.items()})
        for group, state in list(open_groups.items()):
            d, s = sums[group]
            mean = s[:, 1:p + 1] / s[:, :1]
            second = np.zeros((len(s), p, p))
            for k, (i, j) in enumerate(pairs):
                second[:, i, j] = second[:, j, i] = s[:, p + 1 + k] / s[:, 0]
            information = np.einsum("t,tij->ij", d, second - mean[:, :, None] * mean[:, None, :])
            likelihood = state["next"] @ ends[group] - d @ np.log(s[:, 0])
            if not likelihood >= state["likelihood"] - 1e-12 * abs(likelihood):
                state["next"] = (state["at"] + state["next"]) / 2  # went too far
                continue
            if np.linalg.eigvalsh(information)[0] <= 1e-7 * d.sum() or np.abs(state["next"]).max() > 30:
                del open_groups[group]  # flat in some direction: no single finite maximum
                continue
            step = np.linalg.solve(information, ends[group] - d @ mean)
            state |= {"at": state["next"], "next": state["next"] + step, "likelihood": likelihood}
            if np.abs(step).max() < tolerance:
                found[group] = state["at"], np.sqrt(np.diag(np.linalg.inv(information)))
                del open_groups[group]
    return found


def _risk_sums(rows, by, day, ended, x, pairs, effects) -> dict[object, tuple[np.ndarray, np.ndarray]]:
    """For every group and day with ends: their number, and sums over all rows at risk of w, w x and w x x."""
    score = F.lit(None).cast("double")
    for group, b in effects.items():
        mine = F.col(by).eqNullSafe(F.lit(group))
        score = F.when(mine, sum((float(v) * c for v, c in zip(b, x)), F.lit(0.0))).otherwise(score)
    w = F.exp(score)
    parts = [w, *[w * c for c in x], *[w * x[i] * x[j] for i, j in pairs]]
    table = rows.groupBy(by, day).agg(F.count_if(ended).alias("d"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(parts)]).toPandas()
    out = {}
    for group in effects:
        own = table[table[by].isna() if group is None else table[by] == group].sort_values(day, ascending=False)
        risk = own[[f"s{i}" for i in range(len(parts))]].to_numpy(float).cumsum(axis=0)
        d = own["d"].to_numpy(float)
        out[group] = d[d > 0], risk[d > 0]
    return out
