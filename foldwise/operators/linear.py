"""Linear models from one distributed Gram aggregate.

A linear fit needs only ``n``, the term sums, ``Z'Z``, ``Z'y`` and ``y'y``: a
table of ``O(d^2)`` numbers whatever the row count.  One aggregation (with
map-side partial sums) computes it for every group at once, for instance for
every cross-validation fold; Grams add up, so the training Gram of a fold is
the total minus that fold's own Gram, and a fold's squared error follows from
its Gram too.  A whole grid of linear candidates is therefore scored from a
single scan, and only the small Grams reach the driver, where NumPy solves
the ``d x d`` systems.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues of the standardised Gram below this share of the largest are
# treated as zero: they only come from exactly collinear columns. Sensors that
# nearly follow each other have real directions just above it.
RANK_TOL = 1e-12


@dataclass
class Gram:
    """Sufficient statistics of least squares for terms ``z`` and targets ``y``."""

    n: float
    sz: np.ndarray  # (d,)
    sy: np.ndarray  # (t,)
    zz: np.ndarray  # (d, d)
    zy: np.ndarray  # (d, t)
    yy: np.ndarray  # (t,)  sum of y^2 per target

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.n + other.n, self.sz + other.sz, self.sy + other.sy,
                    self.zz + other.zz, self.zy + other.zy, self.yy + other.yy)

    def __sub__(self, other: "Gram") -> "Gram":
        return Gram(self.n - other.n, self.sz - other.sz, self.sy - other.sy,
                    self.zz - other.zz, self.zy - other.zy, self.yy - other.yy)

    @staticmethod
    def zero(d: int, t: int) -> "Gram":
        return Gram(0.0, np.zeros(d), np.zeros(t), np.zeros((d, d)), np.zeros((d, t)), np.zeros(t))


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Above this many terms the Gram is summed in Arrow batches with NumPy rather
# than as one generated aggregate with d^2/2 sum expressions.
WIDE_TERMS = 24


def gram_by(
    df: DataFrame,
    terms: Sequence[Column | str],
    targets: Sequence[str],
    by: str | None = None,
) -> dict:
    """Gram statistics per value of ``by`` (a single entry keyed None without it).

    The result holds ``d(d+1)/2 + d t + 2t + d + 1`` sums per group: bounded by
    the model size, never by the data.
    """
    if len(terms) > WIDE_TERMS:
        return _gram_by_arrow(df, terms, targets, by)
    z = [_as_col(t).cast("double") for t in terms]
    y = [F.col(t).cast("double") for t in targets]
    d, t = len(z), len(y)
    aggs = [F.count(F.lit(1)).cast("double").alias("n")]
    aggs += [F.sum(z[i]).alias(f"sz{i}") for i in range(d)]
    aggs += [F.sum(y[j]).alias(f"sy{j}") for j in range(t)]
    aggs += [F.sum(y[j] * y[j]).alias(f"yy{j}") for j in range(t)]
    aggs += [F.sum(z[i] * z[k]).alias(f"zz{i}_{k}") for i in range(d) for k in range(i, d)]
    aggs += [F.sum(z[i] * y[j]).alias(f"zy{i}_{j}") for i in range(d) for j in range(t)]
    grouped = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    out = {}
    for r in grouped.collect():
        g = Gram.zero(d, t)
        g.n = r["n"] or 0.0
        g.sz = np.array([r[f"sz{i}"] or 0.0 for i in range(d)])
        g.sy = np.array([r[f"sy{j}"] or 0.0 for j in range(t)])
        g.yy = np.array([r[f"yy{j}"] or 0.0 for j in range(t)])
        for i in range(d):
            for k in range(i, d):
                g.zz[i, k] = g.zz[k, i] = r[f"zz{i}_{k}"] or 0.0
            for j in range(t):
                g.zy[i, j] = r[f"zy{i}_{j}"] or 0.0
        out[r[by] if by else None] = g
    return out


def _gram_by_arrow(df, terms, targets, by) -> dict:
    """Wide Gram: each task sums ``A'A`` for ``A = [1, z, y]`` over its Arrow
    batches with NumPy and emits the upper triangle once per group; one small
    aggregation adds the per-task triangles."""
    import pyarrow as pa

    d, t = len(terms), len(targets)
    m = 1 + d + t
    cols = [_as_col(c).cast("double").alias(f"_z{i}") for i, c in enumerate(terms)]
    cols += [F.col(c).cast("double").alias(f"_y{j}") for j, c in enumerate(targets)]
    group = (F.col(by) if by else F.lit(None)).cast("string").alias("_g")
    sel = df.select(group, *cols)
    iu = np.triu_indices(m)

    def partial(batches):
        acc: dict = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            g = b.column(0).to_numpy(zero_copy_only=False)
            a = np.column_stack(
                [np.ones(b.num_rows)] + [b.column(i + 1).to_numpy(zero_copy_only=False)
                                         for i in range(d + t)]
            ).astype(float)
            for key in set(g.tolist()):
                mask = g == key
                rows = a if mask.all() else a[mask]
                acc[key] = acc.get(key, 0.0) + rows.T @ rows
        for key, mat in acc.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(iu[0]), pa.string()),
                 pa.array(np.arange(len(iu[0])), pa.int32()),
                 pa.array(mat[iu], pa.float64())],
                names=["_g", "cell", "value"],
            )

    sums = sel.mapInArrow(partial, "_g string, cell int, value double").groupBy("_g", "cell").agg(
        F.sum("value").alias("value")
    )
    mats: dict = {}
    for r in sums.collect():
        mat = mats.setdefault(r["_g"], np.zeros((m, m)))
        mat[iu[0][r["cell"]], iu[1][r["cell"]]] = r["value"]
    key_type = df.schema[by].dataType.simpleString() if by else None
    out = {}
    for key, mat in mats.items():
        mat = np.triu(mat) + np.triu(mat, 1).T
        g = Gram(mat[0, 0], mat[0, 1:1 + d].copy(), mat[0, 1 + d:].copy(),
                 mat[1:1 + d, 1:1 + d].copy(), mat[1:1 + d, 1 + d:].copy(),
                 np.diag(mat)[1 + d:].copy())
        if key is None:
            out[None] = g
        elif key_type in ("int", "bigint", "smallint", "tinyint"):
            out[int(key)] = g
        else:
            out[key] = g
    return out


def gram(df: DataFrame, terms: Sequence[Column | str], targets: Sequence[str]) -> Gram:
    got = gram_by(df, terms, targets)
    return got.get(None) or Gram.zero(len(terms), len(targets))


@dataclass
class LinearFit:
    """Weights ``w`` (d x t) and intercepts ``b`` (t,) of a linear model."""

    w: np.ndarray
    b: np.ndarray

    def predict(self, terms: Sequence[Column | str], target: int = 0) -> Column:
        expr = F.lit(float(self.b[target]))
        for i, t in enumerate(terms):
            expr = expr + _as_col(t).cast("double") * F.lit(float(self.w[i, target]))
        return expr


def _centered(g: Gram) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    n = max(g.n, 1.0)
    mz, my = g.sz / n, g.sy / n
    szz = g.zz - n * np.outer(mz, mz)
    szy = g.zy - n * np.outer(mz, my)
    return mz, my, szz, szy


def _min_norm_solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the symmetric PSD system ``a w = b``.

    Columns are standardised before the eigen-decomposition so that only
    exactly collinear directions fall below the tolerance.  The norm is that of
    the weights of the original columns.
    """
    scale = np.sqrt(np.clip(np.diag(a), 0.0, None))
    live = scale > 0
    w = np.zeros((a.shape[0], b.shape[1]))
    if not live.any():
        return w
    s = scale[live]
    a_std = a[np.ix_(live, live)] / np.outer(s, s)
    vals, vecs = np.linalg.eigh(a_std)
    keep = vals > RANK_TOL * max(vals.max(), 0.0)
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    solved = (inv @ (b[live] / s[:, None])) / s[:, None]
    if not keep.all():
        # Weights along these directions change no prediction, so the shortest solution has none.
        free, _ = np.linalg.qr(vecs[:, ~keep] / s[:, None])
        solved -= free @ (free.T @ solved)
    w[live] = solved
    return w


def fit_ridge(g: Gram, alpha: float = 0.0, intercept: bool = True) -> LinearFit:
    """Minimise ``sum((y - b - w.z)^2) + alpha * sum(w^2)``, ``b`` unpenalised.

    ``alpha = 0`` is ordinary least squares with the minimum-norm solution.
    Without an intercept this is also linear-kernel ridge regression.
    """
    d, t = g.zy.shape
    if intercept:
        mz, my, a, rhs = _centered(g)
    else:
        mz, my, a, rhs = np.zeros(d), np.zeros(t), g.zz.copy(), g.zy.copy()
    if alpha > 0:
        w = np.linalg.solve(a + alpha * np.eye(d), rhs)
    else:
        w = _min_norm_solve(a, rhs)
    b = my - mz @ w if intercept else np.zeros(t)
    return LinearFit(w, b)


def fit_elastic_net(
    g: Gram, alpha: float, l1_ratio: float = 1.0, tol: float = 1e-13, max_sweeps: int = 200000
) -> LinearFit:
    """Minimise ``RSS/(2n) + alpha*l1*|w|_1 + alpha*(1-l1)*|w|^2/2``, ``b`` free.

    ``l1_ratio = 1`` is the lasso.  Cyclic coordinate descent on the centred
    Gram, run to a tight tolerance so the result is the exact minimiser, not a
    stopped iterate; iteration limits only decide when it is reached.
    """
    n = max(g.n, 1.0)
    mz, my, szz, szy = _centered(g)
    a, c = szz / n, szy / n
    d, t = c.shape
    l1, l2 = alpha * l1_ratio, alpha * (1.0 - l1_ratio)
    w = np.zeros((d, t))
    for j in range(t):
        wj = np.zeros(d)
        for _ in range(max_sweeps):
            biggest = 0.0
            for k in range(d):
                if a[k, k] <= 0:
                    continue
                rho = c[k, j] - a[k] @ wj + a[k, k] * wj[k]
                new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (a[k, k] + l2) + 0.0
                biggest = max(biggest, abs(new - wj[k]))
                wj[k] = new
            if biggest <= tol:
                break
        w[:, j] = wj
    return LinearFit(w, my - mz @ w)


def rss(g: Gram, fit: LinearFit) -> np.ndarray:
    """Squared error per target of ``fit`` on the rows behind ``g``."""
    w, b = fit.w, fit.b
    out = np.zeros(w.shape[1])
    for j in range(w.shape[1]):
        wj, bj = w[:, j], b[j]
        s_py = bj * g.sy[j] + wj @ g.zy[:, j]
        s_pp = g.n * bj * bj + 2 * bj * (wj @ g.sz) + wj @ g.zz @ wj
        out[j] = g.yy[j] - 2 * s_py + s_pp
    return out


def tss(g: Gram) -> np.ndarray:
    n = max(g.n, 1.0)
    return g.yy - g.sy * g.sy / n


def r2_from_gram(g: Gram, fit: LinearFit) -> np.ndarray:
    """Hold-out R^2 per target of ``fit`` on the rows behind ``g``, own mean."""
    e, s = rss(g, fit), tss(g)
    out = np.empty_like(e)
    for j in range(len(e)):
        if s[j] > 0:
            out[j] = 1.0 - e[j] / s[j]
        else:
            out[j] = 1.0 if abs(e[j]) < 1e-12 else 0.0
    return out
