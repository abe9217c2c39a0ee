"""Which settings to try next: a model of the loss over settings, and expected improvement.

The model is a Gaussian process in its feature form: Bayesian least squares on random
Fourier features of the settings.  Only sums over the finished trials reach the
driver, so any number of them will do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.kernels import FourierFeatures, kernel_grams, matrix
from foldwise.session import ship_package

WIDTHS = (0.5, 2.0, 8.0)  # kernel widths to choose among, and shares of noise in the loss
NOISES = (0.01, 0.1, 0.5)
FEATURES = 128
SHORTLIST = 200  # settings from which the proposals are picked one after another


def _evidence(zz: np.ndarray, zy: np.ndarray, yy: float, n: float, noise: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Log evidence of the trials, and mean and precision of the weights under a standard normal prior."""
    precision = zz / noise + np.eye(len(zz))
    mean = np.linalg.solve(precision, zy / noise)
    fit = yy - 2 * mean @ zy + mean @ (zz @ mean)
    return -0.5 * (n * math.log(noise) + np.linalg.slogdet(precision)[1] + fit / noise + mean @ mean), mean, precision


def _inverse(precision: np.ndarray) -> np.ndarray:
    # Column by column: operations on whole matrices can hang in a process that has started Spark's JVM.
    return np.array([np.linalg.solve(precision, column) for column in np.eye(len(precision))])


def _spread(z: np.ndarray, cov: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,jk,ik->i", z, cov, z))


def _expected_gain(mean: np.ndarray, spread: np.ndarray, best: float) -> np.ndarray:
    u = (best - mean) / spread
    below = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in u])
    return spread * (u * below + np.exp(-u * u / 2) / math.sqrt(2 * math.pi))


def propose_trials(finished: DataFrame, open_settings: DataFrame, space: Sequence[tuple[str, Sequence]], loss: str, n: int = 10, seed: int = 75) -> DataFrame:
    """The ``n`` rows of ``open_settings`` expected to lower the loss most, best first.

    ``space`` names each setting and its values in order; both tables have a column per setting,
    and ``finished`` the column ``loss``.  Trials with null, NaN or off-grid values are
    ignored.  Adds ``rank``, ``expected_loss`` and ``expected_gain``.  Each pick counts as tried at its
    expected loss before the next one is made, so that proposals differ.  Without finished
    trials all settings are alike.
    """
    spark = finished.sparkSession
    ship_package(spark)
    names = [name for name, _ in space]
    place = [((F.array_position(F.lit(list(values)), F.col(name)) - 1) / max(len(values) - 1, 1)).alias(f"at_{name}") for name, values in space]
    places = [f"at_{name}" for name in names]
    known = finished.select(*place, F.col(loss).cast("double").alias("loss"), F.lit("all").alias("all")).dropna()
    for name in places:
        known = known.where(F.col(name) >= 0)
    known = known.where(~F.isnan("loss"))
    stats = known.agg(F.avg("loss").alias("mean"), F.stddev_pop("loss").alias("spread"), F.min("loss").alias("best"), F.count("*").alias("n")).first()
    centre, scale = stats["mean"] or 0.0, stats["spread"] or 1.0
    options = []
    for width in WIDTHS:
        kernel = FourierFeatures.draw(len(names), width, FEATURES, seed)
        if not stats["n"]:
            options.append((0.0, np.zeros(FEATURES), np.eye(FEATURES), kernel, NOISES[0]))
            continue
        g = kernel_grams(known.withColumn("loss", (F.col("loss") - centre) / scale), places, ["loss"], kernel, "all")["all"]
        options += [(*_evidence(g.zz, g.zy[:, 0], float(g.yy[0]), g.n, noise), kernel, noise) for noise in NOISES]
    _, mean, precision, kernel, noise = max(options, key=lambda option: option[0])
    cov = _inverse(precision)
    best = ((stats["best"] if stats["n"] else 0.0) - centre) / scale

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            z = kernel(matrix(b, places))
            gain = _expected_gain(z @ mean, _spread(z, cov), best)
            yield b.append_column("gain", pa.array(gain))

    candidates = open_settings.select(*names, *place)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in candidates.schema.fields)
    short = candidates.mapInArrow(judge, f"{kinds}, gain double").orderBy(F.desc("gain"), *names).limit(SHORTLIST).collect()
    z = kernel(np.array([[r[p] for p in places] for r in short], float).reshape(-1, len(places)))
    rows, left = [], list(range(len(short)))
    while left and len(rows) < n:
        expected, spread = z[left] @ mean, _spread(z[left], cov)
        gain = _expected_gain(expected, spread, best)
        k = int(gain.argmax())
        rows.append((*(short[left[k]][name] for name in names), len(rows) + 1, float(expected[k] * scale + centre), float(gain[k] * scale)))
        pull = cov @ z[left[k]]
        cov = cov - np.outer(pull, pull) / (noise + z[left[k]] @ pull)  # a trial at the expected loss leaves the mean as it is
        del left[k]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in open_settings.select(*names).schema.fields)
    return spark.createDataFrame(rows, f"{kinds}, rank int, expected_loss double, expected_gain double")
