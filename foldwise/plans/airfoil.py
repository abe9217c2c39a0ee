"""The airfoil noise study: one target (scaled sound pressure), five features.

Every model query starts from ``prepared``: complete rows, one per test id,
a seeded 70/30 split on the hash of the id, and min-max scaling fitted on the
train rows only.  Linear models are fitted from Gram aggregates; the
reference SQL constants next to the queries state their results for DuckDB.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import linear, profile
from foldwise.operators.boosting import Boosting, predict_boosted
from foldwise.operators.evaluate import r2_expr
from foldwise.operators.features import monomial_columns, monomials, polynomial_array
from foldwise.operators.forest import predict_with_trees
from foldwise.operators.kernels import FourierFeatures, predict_svr
from foldwise.operators.networks import Network, predict_networks
from foldwise.operators.rows import clean_rows, head as head_rows
from foldwise.operators.scale import MinMaxModel, MinMaxScaler, scale_each_side
from foldwise.operators.split import with_exact_split, with_folds, with_split
from foldwise.operators.trees import best_stump
from foldwise.operators.tuning import cv_scores_linear, mean_std, rank_candidates
from foldwise.plans.ingest import ingest_airfoil_lines
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import (
    AIRFOIL_FEATURES as FEATURES,
    AIRFOIL_MEASURES as MEASURES,
    AIRFOIL_TARGET as TARGET,
    read_table,
)

KEY = "test_id"
SEED = 75

# ---------------------------------------------------------------- preparation


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete airfoil rows, one per test id."""
    return clean_rows(read_table(spark, data_dir, "airfoil_tests"), KEY, MEASURES)


def prepared_with_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, MinMaxModel]:
    """Clean rows with ``split`` and train-fitted min-max scaling of all six measures."""
    rows = with_split(clean(spark, data_dir), KEY, 0.3, SEED)
    model = MinMaxScaler(MEASURES).fit(rows, F.col("split") == "train")
    scaled = model.transform(rows).select(KEY, "split", *MEASURES)
    return scaled, model


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_with_model(spark, data_dir)[0]


def train_test_grams(df: DataFrame, terms, targets=(TARGET,)) -> dict:
    """Gram statistics of the train and test sides from one aggregation."""
    return linear.gram_by(df, terms, list(targets), by="split")


# ---------------------------------------------------------------- first look


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five airfoil tests by test id, columns as stored."""
    rows = read_table(spark, data_dir, "airfoil_tests").select(KEY, *MEASURES)
    return head_rows(rows, KEY, 5)


AIRFOIL_HEAD_SQL = """
SELECT DISTINCT test_id, freq, angle, length, velocity, thickness, pressure
FROM airfoil_tests ORDER BY test_id LIMIT 5
"""


def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and feature counts of the clean table, overall and per split side."""
    rows = with_split(clean(spark, data_dir), KEY, 0.3, SEED)
    per = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    total = per.agg(F.lit("all").alias("split"), F.sum("n_rows").alias("n_rows"))
    both = total.unionByName(per)
    return both.select(
        "split",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.lit(len(FEATURES)).alias("n_features"),
        F.lit(1).alias("n_targets"),
    )


_CLEAN_SQL = """
clean AS (
  SELECT DISTINCT test_id, freq, angle, length, velocity, thickness, pressure
  FROM airfoil_tests
  WHERE isfinite(freq) AND isfinite(angle) AND isfinite(length) AND isfinite(velocity)
    AND isfinite(thickness) AND isfinite(pressure)
),
split AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('split75:' || CAST(test_id AS VARCHAR)), 1, 15))::BIGINT
                      % 10000 < 3000 THEN 'test' ELSE 'train' END AS split
  FROM clean
)"""

AIRFOIL_SHAPE_SQL = f"""
WITH {_CLEAN_SQL}
SELECT 'all' AS split, count(*) AS n_rows, 5 AS n_features, 1 AS n_targets FROM split
UNION ALL
SELECT split, count(*), 5, 1 FROM split GROUP BY split
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column over every stored row; null and NaN counted apart."""
    rows = read_table(spark, data_dir, "airfoil_tests")
    return profile.null_counts(rows, [KEY] + MEASURES, MEASURES)


AIRFOIL_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {nan}) AS n_nan,
       count(*) FILTER (WHERE {c} IS NULL OR {nan}) AS n_missing
       FROM airfoil_tests"""
    for c, nan in [(KEY, "false")]
    + [(m, f"{m} IS NOT NULL AND NOT isfinite({m}) AND NOT isinf({m})") for m in MEASURES]
)


def correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the six measures (36 rows)."""
    rows = read_table(spark, data_dir, "airfoil_tests").dropDuplicates([KEY])
    pairs = profile.correlation_pairs(rows, MEASURES)
    return pairs.select("col_a", "col_b", F.col("n_pairs").cast("long"), "corr")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each measure within a rank error of 1e-4 of the count."""
    rows = read_table(spark, data_dir, "airfoil_tests").dropDuplicates([KEY])
    return profile.approx_quantiles(rows, MEASURES, [0.25, 0.5, 0.75])


# ---------------------------------------------------------------- splits and scaling


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, unstratified 70/30 split of the clean rows."""
    return with_split(clean(spark, data_dir), KEY, 0.3, SEED).select(KEY, "split")


AIRFOIL_SPLIT_SQL = f"WITH {_CLEAN_SQL} SELECT test_id, split FROM split"


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size split: the ``ceil(0.3 n)`` smallest hashes are the test side."""
    rows = clean(spark, data_dir).select(KEY)
    return with_exact_split(rows, KEY, 0.3, SEED).select(KEY, "split", "rank")


AIRFOIL_SPLIT_EXACT_SQL = """
WITH {clean}, ranked AS (
  SELECT test_id, row_number() OVER (
      ORDER BY ('0x' || substr(md5('split75:' || CAST(test_id AS VARCHAR)), 1, 15))::BIGINT, test_id
  ) AS rank, count(*) OVER () AS n
  FROM clean
)
SELECT test_id, CASE WHEN rank <= ceil(0.3 * n) THEN 'test' ELSE 'train' END AS split, rank
FROM ranked
""".replace("{clean}", _CLEAN_SQL)


def folds(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """k-fold assignment of the clean train rows by a seeded hash."""
    rows = with_split(clean(spark, data_dir).select(KEY), KEY, 0.3, SEED)
    train = rows.filter(F.col("split") == "train")
    return with_folds(train, KEY, k, SEED).select(KEY, "fold")


AIRFOIL_FOLDS_SQL = f"""
WITH {_CLEAN_SQL}
SELECT test_id,
       CAST(('0x' || substr(md5('fold75:' || CAST(test_id AS VARCHAR)), 1, 15))::BIGINT % 2 AS INTEGER)
         AS fold
FROM split WHERE split = 'train'
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and target scaled with the train rows' ranges, applied to both sides."""
    return prepared(spark, data_dir)


AIRFOIL_MINMAX_SCALE_SQL = f"""
WITH {_CLEAN_SQL}, r AS (
  SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in MEASURES)}
  FROM split WHERE split = 'train'
)
SELECT test_id, split,
  {", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
             for c in MEASURES)}
FROM split, r
"""


def minmax_scale_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side of the split scaled with its own ranges."""
    rows = with_split(clean(spark, data_dir), KEY, 0.3, SEED)
    return scale_each_side(rows, MEASURES, "split").select(KEY, "split", *MEASURES)


AIRFOIL_MINMAX_SCALE_EACH_SQL = f"""
WITH {_CLEAN_SQL}, r AS (
  SELECT split AS side, {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in MEASURES)}
  FROM split GROUP BY split
)
SELECT test_id, split,
  {", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
             for c in MEASURES)}
FROM split JOIN r ON split.split = r.side
"""

# ---------------------------------------------------------------- least squares


def holdout_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core study: least squares on train, hold-out R^2 of scaled pressure on test.

    One Gram aggregate grouped by split side feeds both the fit (train Gram)
    and the score (test Gram): the table is scanned once for the model.
    """
    df = prepared(spark, data_dir)
    grams = train_test_grams(df, FEATURES)
    fit = linear.fit_ridge(grams["train"], 0.0)
    test = grams.get("test", linear.Gram.zero(len(FEATURES), 1))
    r2 = float(linear.r2_from_gram(test, fit)[0])
    return spark.createDataFrame(
        [(int(grams["train"].n), int(test.n), r2)], "n_train bigint, n_test bigint, r2 double"
    )


def ols_fit(spark: SparkSession, data_dir: str):
    df = prepared(spark, data_dir)
    grams = train_test_grams(df, FEATURES)
    return df, grams, linear.fit_ridge(grams["train"], 0.0)


def _weights_frame(spark, fit: linear.LinearFit, prefix_cols=(), prefix_vals=(), extra=None):
    rows = []
    terms = ["intercept"] + FEATURES
    values = [float(fit.b[0])] + [float(v) for v in fit.w[:, 0]]
    for t, v in zip(terms, values):
        rows.append(tuple(prefix_vals) + (t, v) + (tuple(extra) if extra else ()))
    return rows


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted least-squares weight of the intercept and of each scaled feature."""
    _, _, fit = ols_fit(spark, data_dir)
    rows = _weights_frame(spark, fit)
    return spark.createDataFrame(rows, "term string, weight double")


def ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge at the default penalty 1.0 and the tuned 0.2: weights and hold-out R^2."""
    df = prepared(spark, data_dir)
    grams = train_test_grams(df, FEATURES)
    rows = []
    for alpha in (1.0, 0.2):
        fit = linear.fit_ridge(grams["train"], alpha)
        r2 = float(linear.r2_from_gram(grams["test"], fit)[0])
        rows += _weights_frame(spark, fit, (), (alpha,), (r2,))
    return spark.createDataFrame(rows, "alpha double, term string, weight double, test_r2 double")


def lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso at the default penalty 1.0 and the tuned 1e-4: weights and hold-out R^2."""
    df = prepared(spark, data_dir)
    grams = train_test_grams(df, FEATURES)
    rows = []
    for alpha in (1.0, 0.0001):
        fit = linear.fit_elastic_net(grams["train"], alpha, 1.0)
        r2 = float(linear.r2_from_gram(grams["test"], fit)[0])
        rows += _weights_frame(spark, fit, (), (alpha,), (r2,))
    return spark.createDataFrame(rows, "alpha double, term string, weight double, test_r2 double")


# ---------------------------------------------------------------- polynomial models


def polynomial_features(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """All monomials of the scaled features up to ``degree``, bias first."""
    df = prepared(spark, data_dir)
    return df.select(
        KEY, "split", polynomial_array(FEATURES, degree).alias("terms"), F.col(TARGET).alias("y")
    )


def _polynomial_fit(df: DataFrame, degree: int) -> tuple[dict, linear.LinearFit, list]:
    terms = monomial_columns(FEATURES, degree)
    grams = train_test_grams(df, terms)
    fit = linear.fit_ridge(grams["train"], 0.0, intercept=False)
    return grams, fit, terms


def polynomial_regression(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Least squares over all monomials (bias included, no separate intercept);
    predictions for every test row."""
    df = prepared(spark, data_dir)
    _, fit, terms = _polynomial_fit(df, degree)
    test = df.filter(F.col("split") == "test")
    return test.select(KEY, F.col(TARGET).alias("y"), fit.predict(terms).alias("prediction"))


def degree_sweep(spark: SparkSession, data_dir: str, degrees=(1, 2, 3)) -> DataFrame:
    """Hold-out R^2 of polynomial least squares per degree, and the best degree.

    One Gram at the top degree (grouped by split side) serves every degree:
    the lower degrees' monomials are a leading block of the top degree's.
    """
    df = prepared(spark, data_dir)
    top = max(degrees)
    terms = monomial_columns(FEATURES, top)
    grams = train_test_grams(df, terms)
    rows = []
    for d in degrees:
        m = len(monomials(len(FEATURES), d))
        sub = {k: _leading_block(g, m) for k, g in grams.items()}
        fit = linear.fit_ridge(sub["train"], 0.0, intercept=False)
        rows.append((d, m, float(linear.r2_from_gram(sub["test"], fit)[0])))
    best = max(rows, key=lambda r: (r[2], -r[0]))[0]
    return spark.createDataFrame(
        [(d, m, r2, d == best) for d, m, r2 in rows],
        "degree int, n_terms int, r2 double, best boolean",
    )


def score_lines(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """Predict the sound pressure, in dB, of every valid landed measurement line.

    The model is polynomial least squares over all complete airfoil tests.  Lines
    are scaled with the ranges of these tests, without clipping, and never
    change the model.
    """
    tests = clean(spark, data_dir)
    scaler = MinMaxScaler(FEATURES).fit(tests)
    terms = monomial_columns(FEATURES, degree)
    fit = linear.fit_ridge(linear.gram(scaler.transform(tests), terms, [TARGET]), 0.0, intercept=False)
    landed = ingest_airfoil_lines(spark, data_dir)
    return scaler.transform(landed).select("file_name", "line_no", TARGET, fit.predict(terms).alias("prediction"))


def _leading_block(g: linear.Gram, m: int) -> linear.Gram:
    return linear.Gram(g.n, g.sz[:m], g.sy, g.zz[:m, :m], g.zy[:m], g.yy)


# ---------------------------------------------------------------- cross-validation of linear models


def _fold_grams(df: DataFrame, side: str, k: int) -> dict:
    rows = with_folds(df.filter(F.col("split") == side), KEY, k, SEED)
    return linear.gram_by(rows, FEATURES, [TARGET], by="fold")


def _side_fold_grams(df: DataFrame, k: int) -> dict:
    """Fold Grams of both sides from one aggregation keyed by side and fold."""
    rows = with_folds(df, KEY, k, SEED).withColumn(
        "side_fold", F.concat_ws(":", "split", F.col("fold").cast("string"))
    )
    flat = linear.gram_by(rows, FEATURES, [TARGET], by="side_fold")
    out: dict = {"train": {}, "test": {}}
    for key, g in flat.items():
        side, fold = key.split(":")
        out[side][int(fold)] = g
    return out


def cross_val_ols(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Two-fold cross-validated R^2 of least squares inside the train rows."""
    grams = _fold_grams(prepared(spark, data_dir), "train", k)
    scores = cv_scores_linear(grams, lambda g: linear.fit_ridge(g, 0.0))
    mean, std = mean_std(scores)
    total = sum(g.n for g in grams.values())
    rows = [
        (f, int(total - grams[f].n), int(grams[f].n), s, mean, std)
        for f, s in zip(sorted(grams), scores)
    ]
    return spark.createDataFrame(
        rows,
        "fold int, n_fit bigint, n_score bigint, r2 double, mean_r2 double, std_r2 double",
    )


LINEAR_DEFAULTS = {
    "LR": lambda g: linear.fit_ridge(g, 0.0),
    "RD": lambda g: linear.fit_ridge(g, 1.0),
    "LAS": lambda g: linear.fit_elastic_net(g, 1.0, 1.0),
}
LINEAR_TUNED = {
    "LR": lambda g: linear.fit_ridge(g, 0.0),
    "RD": lambda g: linear.fit_ridge(g, 0.2),
    "LAS": lambda g: linear.fit_elastic_net(g, 0.0001, 1.0),
}
DATASETS = {"Train": "train", "Test": "test"}


def _linear_scores(spark: SparkSession, grams: dict, models: dict) -> DataFrame:
    rows = []
    for name, fit in models.items():
        for dataset, side in DATASETS.items():
            mean, std = mean_std(cv_scores_linear(grams[side], fit))
            rows.append((name, dataset, mean, std))
    return spark.createDataFrame(rows, "name string, dataset string, score double, std_dev double")


def compare_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model comparison of LR, RD and LAS: two-fold CV inside the train and inside
    the test rows, mean and population deviation per model and set."""
    grams = _side_fold_grams(prepared(spark, data_dir), 2)
    return _linear_scores(spark, grams, LINEAR_DEFAULTS)


def linear_score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default versus tuned linear models, paired by name and dataset; the change
    rounded half-even to two decimals and shown in whole percentage points."""
    grams = _side_fold_grams(prepared(spark, data_dir), 2)
    default = _linear_scores(spark, grams, LINEAR_DEFAULTS).select(
        "name", "dataset", F.col("score").alias("default_score")
    )
    tuned = _linear_scores(spark, grams, LINEAR_TUNED).select(
        "name", "dataset", F.col("score").alias("tuned_score")
    )
    paired = default.join(tuned, ["name", "dataset"], "inner")
    change = F.bround(F.col("tuned_score") - F.col("default_score"), 2)
    return paired.withColumn("score_change", change).withColumn(
        "per", F.col("score_change") * 100
    )


# ---------------------------------------------------------------- grid searches


RIDGE_SOLVERS = ["svd", "cholesky", "lsqr"]


def ridge_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60 ridge candidates (20 penalties x 3 solvers) with 2-fold CV scores.

    The three solvers give the same model, so each penalty is fitted once and
    its scores are shared by its three candidates.
    """
    grams = _fold_grams(prepared(spark, data_dir), "train", 2)
    rows = []
    for i in range(20):
        alpha = round(0.05 * i, 2)
        mean, std = mean_std(cv_scores_linear(grams, lambda g, a=alpha: linear.fit_ridge(g, a)))
        for s, solver in enumerate(RIDGE_SOLVERS):
            rows.append((3 * i + s, alpha, solver, mean, std))
    scores = spark.createDataFrame(
        rows, "candidate_id int, alpha double, solver string, mean_score double, std_score double"
    )
    return rank_candidates(scores)


def ridge_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked two-fold CV scores of the 60 ridge candidates."""
    return ridge_grid_scores(spark, data_dir)


def ridge_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank-1 ridge candidate refitted on all train rows: weights and hold-out R^2."""
    best = ridge_grid_scores(spark, data_dir).filter(F.col("rank") == 1).first()
    df = prepared(spark, data_dir)
    grams = train_test_grams(df, FEATURES)
    fit = linear.fit_ridge(grams["train"], best["alpha"])
    r2 = float(linear.r2_from_gram(grams["test"], fit)[0])
    rows = [
        (t, best["candidate_id"], best["alpha"], w, r2)
        for t, _, w, _ in [(r[0], None, r[1], None) for r in _weights_frame(spark, fit)]
    ]
    return spark.createDataFrame(
        rows, "term string, candidate_id int, alpha double, weight double, test_r2 double"
    )


LASSO_ALPHAS = [0.0001, 0.0002, 0.001, 0.01, 0.1, 0.2, 0.5, 0.8, 1.0]


def lasso_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold CV of lasso per penalty; iteration limits and tolerances of the
    original grid only decide convergence, so each penalty is solved exactly once."""
    grams = _fold_grams(prepared(spark, data_dir), "train", 10)
    rows = []
    for alpha in LASSO_ALPHAS:
        mean, std = mean_std(
            cv_scores_linear(grams, lambda g, a=alpha: linear.fit_elastic_net(g, a, 1.0))
        )
        rows.append((alpha, mean, std))
    scores = spark.createDataFrame(rows, "alpha double, mean_score double, std_score double")
    return rank_candidates(scores, order_key="alpha")


# ---------------------------------------------------------------- trees


def tree_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best depth-one split of scaled pressure over the train rows."""
    train = prepared(spark, data_dir).filter(F.col("split") == "train")
    return best_stump(train, FEATURES, TARGET)


AIRFOIL_TREE_STUMP_SQL = f"""
WITH {_CLEAN_SQL}, r AS (
  SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in MEASURES)}
  FROM split WHERE split = 'train'
), s AS (
  SELECT {", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
                    for c in MEASURES)}
  FROM split, r WHERE split = 'train'
), long AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS feature, {i} AS fpos, {f} AS v, pressure AS y FROM s"
                      for i, f in enumerate(FEATURES))}
), pv AS (
  SELECT feature, fpos, v, count(*) AS n, sum(y) AS s, sum(y * y) AS ss FROM long GROUP BY ALL
), cum AS (
  SELECT *, sum(n) OVER w AS cn, sum(s) OVER w AS cs, sum(ss) OVER w AS css,
         lead(v) OVER (PARTITION BY feature ORDER BY v) AS v_next,
         sum(n) OVER (PARTITION BY feature) AS tn, sum(s) OVER (PARTITION BY feature) AS ts,
         sum(ss) OVER (PARTITION BY feature) AS tss
  FROM pv WINDOW w AS (PARTITION BY feature ORDER BY v ROWS UNBOUNDED PRECEDING)
), c AS (
  SELECT feature, fpos, (v + v_next) / 2 AS threshold, cn AS n_left, tn - cn AS n_right,
         cs / cn AS left_mean, (ts - cs) / (tn - cn) AS right_mean,
         (css - cs * cs / cn) + ((tss - css) - (ts - cs) * (ts - cs) / (tn - cn)) AS sse
  FROM cum WHERE v_next IS NOT NULL
)
SELECT feature, threshold, n_left, n_right, left_mean, right_mean, sse FROM c
ORDER BY round(sse, 12), fpos, threshold LIMIT 1
"""


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    df = prepared(spark, data_dir)
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fully grown regression tree on the train rows, predicting every test row."""
    return predict_with_trees(*_sides(spark, data_dir), KEY, FEATURES, TARGET, seed=SEED)


def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 fully grown trees on all train rows, with one random threshold per feature
    and node, predicting every test row by their mean."""
    return predict_with_trees(
        *_sides(spark, data_dir), KEY, FEATURES, TARGET, n_trees=100, random_thresholds=True, seed=SEED)


def _test_targets_hidden(df: DataFrame) -> DataFrame:
    return df.withColumn(TARGET, F.when(F.col("split") == "train", F.col(TARGET)))


def _by_setting(predictions: DataFrame, *names: str) -> DataFrame:
    return predictions.select(F.lit(list(names))[F.col("setting")].alias("setting"), KEY, "prediction")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosted trees of depth 6 from the start value 0.5, at the default settings and
    the tuned ones (leaf penalty 5, half of the rows each round); predictions for every test row."""
    settings = [Boosting(), Boosting(l2=5.0, subsample=0.5)]
    rows = _test_targets_hidden(prepared(spark, data_dir))
    return _by_setting(predict_boosted(rows, KEY, FEATURES, TARGET, settings, seed=SEED), "default", "tuned")


# ---------------------------------------------------------------- kernel models


def svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epsilon-insensitive regression (epsilon 0.1) with an RBF kernel,
    gamma = 1 / (d * variance of all train feature values), at cost 1 (default)
    and 7 (tuned), on random Fourier features; predictions for every test row."""
    _, df = write_table(prepared(spark, data_dir), "svr-rows")
    pooled = df.where("split = 'train'").select(F.explode(F.array(*FEATURES)).alias("v"))
    kernel = FourierFeatures.draw(len(FEATURES), 1 / (len(FEATURES) * pooled.agg(F.var_pop("v")).first()[0]), seed=SEED)
    return _by_setting(predict_svr(_test_targets_hidden(df), KEY, FEATURES, TARGET, kernel, [1.0, 7.0]), "default", "tuned")


# ---------------------------------------------------------------- networks


def _network(spark: SparkSession, data_dir: str, setting: Network) -> DataFrame:
    rows = _test_targets_hidden(prepared(spark, data_dir))
    return predict_networks(rows, KEY, FEATURES, TARGET, [setting], seed=SEED).select(KEY, "prediction")


def mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hidden layer of 100 ReLU units, Adam at rate 0.001, 200 passes."""
    return _network(spark, data_dir, Network())


def deep_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hidden layers 512, 256 and 128, Adam at rate 0.005, 100 passes."""
    return _network(spark, data_dir, Network((512, 256, 128), 5e-3, 100))
