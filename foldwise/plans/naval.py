"""The naval propulsion study: two decay targets, sixteen sensors.

``prepared`` keeps complete rows, one per state id, drops the sensors that
hold a single value (found from the data), splits 70/30 on the hash of the
state id and min-max scales every kept column on the train rows.  Ship speed
follows the lever position exactly, so least squares takes the minimum-norm
solution; predictions stay unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import linear, profile
from foldwise.operators.cells import nearest_in_cells
from foldwise.operators.forest import predict_with_trees
from foldwise.operators.kernels import FourierFeatures, kernel_grams
from foldwise.operators.rows import clean_rows
from foldwise.operators.scale import MinMaxScaler
from foldwise.operators.split import with_folds, with_split
from foldwise.operators.tuning import (
    cv_scores_linear,
    grid_points,
    mean_std,
    param_grid_frame,
    rank_candidates,
)
from foldwise.plans.ingest import ingest_naval_lines
from foldwise.session import ship_package
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import NAVAL_MEASURES as MEASURES, NAVAL_TARGETS as TARGETS, read_table

KEY = "state_id"
SEED = 75


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "naval_states")


def kept_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """The measures left after dropping columns with at most one distinct value."""
    dropped = set(profile.constant_columns(states(spark, data_dir), MEASURES))
    return [c for c in MEASURES if c not in dropped]


def prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Clean, split and train-scaled naval rows, and the feature names kept."""
    kept = kept_columns(spark, data_dir)
    rows = with_split(clean_rows(states(spark, data_dir), KEY, kept), KEY, 0.3, SEED)
    model = MinMaxScaler(kept).fit(rows, F.col("split") == "train")
    features = [c for c in kept if c not in TARGETS]
    return model.transform(rows).select(KEY, "split", *kept), features


# ---------------------------------------------------------------- profiling


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values per measure."""
    return profile.distinct_counts(states(spark, data_dir), MEASURES)


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct estimates per measure (1% error, exact when small)."""
    return profile.approx_distinct_counts(states(spark, data_dir), MEASURES, rsd=0.01)


def drop_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of each measure and whether it is dropped as constant; the table
    without the dropped columns is written as the side output."""
    rows = states(spark, data_dir)
    report = profile.min_max(rows, MEASURES)
    dropped = [r["column"] for r in report.filter("dropped").select("column").collect()]
    write_table(rows.drop(*dropped), "naval_states_kept")
    return report


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, missing, distinct, range and mean per measure over one row per state."""
    rows = states(spark, data_dir).dropDuplicates([KEY])
    return profile.profile_report(rows, MEASURES)


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower triangle of the correlation matrix of the non-constant columns."""
    kept = kept_columns(spark, data_dir)
    rows = states(spark, data_dir).dropDuplicates([KEY])
    pairs = profile.correlation_pairs(rows, kept, lower_only=True)
    return pairs.select("col_a", "col_b", "pos_a", "pos_b", "corr")


# ---------------------------------------------------------------- preparation


def prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared table, written partitioned by split and read back."""
    df, _ = prepared(spark, data_dir)
    _, written = write_table(df, "naval_prepared", partition_by=["split"])
    kept = [c for c in df.columns if c not in (KEY, "split")]
    return written.select(KEY, "split", *kept)


def folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold assignment of the prepared train rows by a seeded hash."""
    df, _ = prepared(spark, data_dir)
    train = df.filter(F.col("split") == "train").select(KEY)
    return with_folds(train, KEY, k, SEED).select(KEY, "fold")


# ---------------------------------------------------------------- linear models


def _grams(spark, data_dir):
    df, features = prepared(spark, data_dir)
    return df, features, linear.gram_by(df, features, TARGETS, by="split")


def holdout_multi_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares model per target; hold-out R^2 per target and their mean."""
    _, features, grams = _grams(spark, data_dir)
    fit = linear.fit_ridge(grams["train"], 0.0)
    r2 = linear.r2_from_gram(grams["test"], fit)
    n_train, n_test = int(grams["train"].n), int(grams["test"].n)
    rows = [(t, n_train, n_test, float(r2[j])) for j, t in enumerate(TARGETS)]
    rows.append(("mean", n_train, n_test, float(r2.mean())))
    return spark.createDataFrame(rows, "target string, n_train bigint, n_test bigint, r2 double")


def multi_output_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both targets predicted for every test state by one model per target."""
    df, features, grams = _grams(spark, data_dir)
    fit = linear.fit_ridge(grams["train"], 0.0)
    test = df.filter(F.col("split") == "test")
    return test.select(
        KEY, *TARGETS,
        *[fit.predict(features, j).alias(f"pred_{t}") for j, t in enumerate(TARGETS)],
    )


ELASTIC_NET_SETTINGS = [(1.0, 0.5), (0.001, 0.3)]


def elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net per target at the default (1.0, 0.5) and tuned (0.001, 0.3)
    settings: weights and hold-out R^2."""
    _, features, grams = _grams(spark, data_dir)
    rows = []
    for alpha, l1 in ELASTIC_NET_SETTINGS:
        fit = linear.fit_elastic_net(grams["train"], alpha, l1)
        r2 = linear.r2_from_gram(grams["test"], fit)
        for j, t in enumerate(TARGETS):
            rows.append((t, alpha, "intercept", l1, float(fit.b[j]), float(r2[j])))
            for i, f in enumerate(features):
                rows.append((t, alpha, f, l1, float(fit.w[i, j]), float(r2[j])))
    return spark.createDataFrame(
        rows,
        "target string, alpha double, term string, l1_ratio double, weight double, test_r2 double",
    )


def kernel_ridge_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-kernel ridge (no intercept) per target at penalties 1.0 and 0.1."""
    _, features, grams = _grams(spark, data_dir)
    rows = []
    for alpha in (1.0, 0.1):
        fit = linear.fit_ridge(grams["train"], alpha, intercept=False)
        tr = linear.r2_from_gram(grams["train"], fit)
        te = linear.r2_from_gram(grams["test"], fit)
        for j, t in enumerate(TARGETS):
            rows.append((t, alpha, float(tr[j]), float(te[j])))
    return spark.createDataFrame(
        rows, "target string, alpha double, train_r2 double, test_r2 double"
    )


RIDGE_SPACE = [
    ("alpha", [0.0, 0.01, 0.05, 0.1, 0.5]),
    ("max_iter", [1000, 2000, 5000]),
    ("solver", ["svd", "cholesky", "lsqr"]),
]


def ridge_grid_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold CV of ridge (one model per target) over 45 candidates, ranked.

    Iteration limits and solvers give the same model, so each penalty is fitted
    once per fold from the fold Grams of a single aggregation.
    """
    df, features = prepared(spark, data_dir)
    train = with_folds(df.filter(F.col("split") == "train"), KEY, k, SEED)
    grams = linear.gram_by(train, features, TARGETS, by="fold")
    by_alpha = {}
    for alpha in RIDGE_SPACE[0][1]:
        by_alpha[alpha] = mean_std(cv_scores_linear(grams, lambda g, a=alpha: linear.fit_ridge(g, a)))
    rows = []
    for cid, p in enumerate(grid_points(RIDGE_SPACE)):
        mean, std = by_alpha[p["alpha"]]
        rows.append((cid, p["alpha"], p["max_iter"], p["solver"], mean, std))
    scores = spark.createDataFrame(
        rows,
        "candidate_id int, alpha double, max_iter int, solver string, mean_score double, std_score double",
    )
    return rank_candidates(scores)


# ---------------------------------------------------------------- nearest neighbours


def _train_test(spark, data_dir):
    df, features = prepared(spark, data_dir)
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test"), features


def knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """kNN predictions of both targets for every test state: default (5, uniform)
    and tuned (3, distance-weighted), from one exact neighbour search."""
    from foldwise.operators.neighbors import knn_predict, nearest

    ship_package(spark)
    train, test, features = _train_test(spark, data_dir)
    neigh = nearest(test, train, features, 5, KEY, KEY, carry=TARGETS)
    settings = [("default", 5, "uniform"), ("tuned", 3, "distance")]
    out = knn_predict(neigh, TARGETS, settings).withColumnRenamed("q", KEY)
    return out.select("setting", KEY, *[f"pred_{t}" for t in TARGETS])


def knn_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Both targets of every test state as the mean over up to five train states in the nearest cells."""
    train, test, features = _train_test(spark, data_dir)
    near = nearest_in_cells(test, train, features, k, KEY, KEY, carry=TARGETS, seed=SEED)
    return near.groupBy(F.col("q").alias(KEY)).agg(
        F.count("*").cast("int").alias("n_neighbours"), *[F.avg(t).alias(f"pred_{t}") for t in TARGETS])


def drift_report(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """Errors of the study's ridge model on newly landed states, per file.

    The model is fitted on all complete states.  Landed lines are scaled with the ranges of
    these states, without clipping, and never change the model.
    """
    kept = kept_columns(spark, data_dir)
    features = [c for c in kept if c not in TARGETS]
    known = clean_rows(states(spark, data_dir), KEY, kept)
    scaler = MinMaxScaler(features).fit(known)
    fit = linear.fit_ridge(linear.gram(scaler.transform(known), features, TARGETS), alpha)
    inside = F.lit(True)
    for f in features:
        inside = inside & F.col(f).between(scaler.mins[f], scaler.maxs[f])
    landed = scaler.transform(ingest_naval_lines(spark, data_dir).withColumn("outside", ~inside))
    errors = {t: fit.predict(features, j) - F.col(t) for j, t in enumerate(TARGETS)}
    return landed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), F.count_if("outside").alias("n_outside"),
        *[c for t, e in errors.items() for c in (F.avg(e).alias(f"bias_{t}"), F.sqrt(F.avg(e * e)).alias(f"rmse_{t}"))])


KNN_SPACE = [
    ("algorithm", ["auto", "kd_tree", "ball_tree"]),
    ("leaf_size", [25, 30, 35]),
    ("n_neighbors", list(range(1, 13))),
    ("weights", ["uniform", "distance"]),
]


def knn_grid_search(spark: SparkSession, data_dir: str, k_folds: int = 5) -> DataFrame:
    """Five-fold CV of kNN over 216 candidates from one neighbour search.

    Each train row's 12 nearest rows of the other folds are found once; every
    (k, weights) pair is scored from those lists.  Index type and leaf size do
    not change neighbours, so 24 distinct models cover the 216 candidates.
    """
    from foldwise.operators.neighbors import nearest

    ship_package(spark)
    train, _, features = _train_test(spark, data_dir)
    train = with_folds(train, KEY, k_folds, SEED)
    kmax = max(KNN_SPACE[2][1])
    neigh = nearest(train, train, features, kmax, KEY, KEY, carry=TARGETS, exclude_equal="fold")
    truth = train.select(F.col(KEY).alias("q"), "fold", *[F.col(t).alias(f"y_{t}") for t in TARGETS])
    ks = F.explode(F.sequence(F.col("rank"), F.lit(kmax))).alias("k")
    per_k = neigh.select("q", "rank", "dist", *TARGETS, ks)
    zero = F.col("dist") == 0
    inv = F.when(~zero, 1 / F.col("dist"))
    aggs = []
    for t in TARGETS:
        aggs.append(F.avg(t).alias(f"u_{t}"))
        z_mean = F.sum(F.when(zero, F.col(t))) / F.count_if(zero)
        w_mean = F.sum(F.col(t) * inv) / F.sum(inv)
        aggs.append(F.when(F.count_if(zero) > 0, z_mean).otherwise(w_mean).alias(f"d_{t}"))
    preds = per_k.groupBy("q", "k").agg(*aggs).join(truth, "q")
    fold_aggs = []
    for w in ("u", "d"):
        for t in TARGETS:
            y, p = F.col(f"y_{t}"), F.col(f"{w}_{t}")
            fold_aggs.append((1 - F.sum((y - p) * (y - p)) / (F.var_pop(y) * F.count(y))).alias(f"r2_{w}_{t}"))
    per_fold = preds.groupBy("k", "fold").agg(*fold_aggs)
    rows = []
    for w, name in (("u", "uniform"), ("d", "distance")):
        score = sum(F.col(f"r2_{w}_{t}") for t in TARGETS) / len(TARGETS)
        rows.append(per_fold.select("k", F.lit(name).alias("weights"), score.alias("s")))
    scored = rows[0].unionByName(rows[1]).groupBy("k", "weights").agg(
        F.avg("s").alias("mean_score"), F.stddev_pop("s").alias("std_score")
    )
    grid = param_grid_frame(spark, KNN_SPACE, {"algorithm": "string", "leaf_size": "int",
                                               "n_neighbors": "int", "weights": "string"})
    joined = grid.join(
        F.broadcast(scored.withColumnRenamed("k", "n_neighbors")), ["n_neighbors", "weights"], "left"
    )
    ranked = rank_candidates(joined.withColumn("candidate_id", F.col("candidate_id").cast("int")))
    return ranked.select("candidate_id", "algorithm", "leaf_size", "n_neighbors", "weights",
                         "mean_score", "std_score", "rank")


# ---------------------------------------------------------------- trees


def _tree_predictions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Both targets of every test state, each by trees of its own."""
    train, test, features = _train_test(spark, data_dir)
    return predict_with_trees(train, test, KEY, features, TARGETS, seed=SEED, **settings)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fully grown regression tree per target that splits nodes of three rows or more."""
    return _tree_predictions(spark, data_dir, min_split=3)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 fully grown trees per target, each on a bootstrap of the train rows."""
    return _tree_predictions(spark, data_dir, n_trees=100, bootstrap=True)


# ---------------------------------------------------------------- kernel models


def kernel_ridge_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF kernel ridge (no intercept) per target on random Fourier features, at the
    penalties 1.0 and 0.1 with gamma = 1/d; train and hold-out R^2."""
    df, features = prepared(spark, data_dir)
    gamma = 1.0 / len(features)
    kernel = FourierFeatures.draw(len(features), gamma, seed=SEED)
    grams = kernel_grams(df, features, TARGETS, kernel, "split")
    rows = []
    for alpha in (1.0, 0.1):
        fit = linear.fit_ridge(grams["train"], alpha, intercept=False)
        tr = linear.r2_from_gram(grams["train"], fit)
        te = linear.r2_from_gram(grams["test"], fit)
        for j, t in enumerate(TARGETS):
            rows.append((t, alpha, gamma, len(kernel.offsets), float(tr[j]), float(te[j])))
    return spark.createDataFrame(
        rows, "target string, alpha double, gamma double, n_components int, train_r2 double, test_r2 double"
    )
