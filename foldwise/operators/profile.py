"""Column profiling: missing values, distinct values, ranges, quantiles, correlation.

Each profile is one aggregation over the table (partial aggregates per task,
one small merge), and the per-column results are unpivoted inside Spark with
``explode`` of a struct array, so nothing is looped over on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numbers import is_missing, is_present


def _present(c: str) -> Column:
    """The value when neither null nor NaN, else null; -0.0 folded into 0.0."""
    return F.when(is_present(c), F.col(c) + F.lit(0.0))


def _unpivot(agg_row: DataFrame, fields: list[tuple[str, list[tuple[str, Column]]]]) -> DataFrame:
    structs = [
        F.struct(F.lit(name).alias("column"), *[expr.alias(alias) for alias, expr in cols])
        for name, cols in fields
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_counts(df: DataFrame, cols: Sequence[str], double_cols: Sequence[str]) -> DataFrame:
    """Per column: stored rows, nulls, NaNs and their sum, over every stored row."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
        nan = F.count_if(F.isnan(c)) if c in double_cols else F.lit(0).cast("long")
        aggs.append(nan.alias(f"nan_{c}"))
    row = df.agg(*aggs)
    fields = [
        (c, [("n_rows", F.col("n_rows")), ("n_null", F.col(f"null_{c}")),
             ("n_nan", F.col(f"nan_{c}").cast("long"))])
        for c in cols
    ]
    out = _unpivot(row, fields)
    return out.withColumn("n_missing", F.col("n_null") + F.col("n_nan"))


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value)`` rows of the non-missing values, unpivoted in-stream."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _present(c).alias("value")) for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.*").filter(F.col("value").isNotNull())


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-missing values per column; 0.0 and -0.0 count once.

    The values are unpivoted and de-duplicated per ``(column, value)`` with
    map-side combining, then counted per column: two small aggregates instead
    of one wide multi-distinct expansion.
    """
    distinct = _long_values(df, cols).select("column", "value").distinct()
    counts = distinct.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, pos int")
    return (
        names.join(F.broadcast(counts), "column", "left")
        .select("column", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "pos")
        .orderBy("pos")
        .drop("pos")
    )


def approx_distinct_counts(
    df: DataFrame, cols: Sequence[str], rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """HyperLogLog++ estimates per column, exact where the count is small.

    One sketch pass gives every estimate within the relative error ``rsd``.
    Columns estimated below ``exact_below`` are then counted exactly; their
    distinct sets are small by that very estimate, so the exact pass is a
    cheap partial aggregate.
    """
    sketch = _long_values(df, cols).groupBy("column").agg(
        F.approx_count_distinct("value", rsd).alias("n")
    )
    row = {c: 0 for c in cols}
    row.update({r["column"]: r["n"] for r in sketch.collect()})
    small = [c for c in cols if row[c] < exact_below]
    exact = {}
    if small:
        exact = {r["column"]: r["n_distinct"] for r in distinct_counts(df, small).collect()}
    values = [(c, float(exact.get(c, row[c]))) for c in cols]
    spark = df.sparkSession
    return spark.createDataFrame(values, "column string, n_distinct_approx double")


def min_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: min and max of non-missing values and whether it is constant."""
    aggs = []
    for c in cols:
        v = _present(c)
        aggs += [F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
    row = df.agg(*aggs)
    fields = [(c, [("min_value", F.col(f"lo_{c}")), ("max_value", F.col(f"hi_{c}"))]) for c in cols]
    out = _unpivot(row, fields)
    return out.withColumn(
        "dropped", F.col("min_value").isNull() | (F.col("min_value") == F.col("max_value"))
    )


def constant_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Names of columns with at most one distinct non-missing value."""
    return [r["column"] for r in min_max(df, cols).filter("dropped").collect()]


def profile_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, missing, distinct, range and mean per column, and whether it is constant."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        v = _present(c)
        aggs += [
            F.count_if(is_missing(c)).alias(f"miss_{c}"),
            F.count_distinct(v).alias(f"d_{c}"),
            F.min(v).alias(f"lo_{c}"),
            F.max(v).alias(f"hi_{c}"),
            F.avg(v).alias(f"mean_{c}"),
        ]
    row = df.agg(*aggs)
    fields = [
        (c, [("n_rows", F.col("n_rows")), ("n_missing", F.col(f"miss_{c}")),
             ("n_distinct", F.col(f"d_{c}")), ("min_value", F.col(f"lo_{c}")),
             ("max_value", F.col(f"hi_{c}")), ("mean_value", F.col(f"mean_{c}"))])
        for c in cols
    ]
    return _unpivot(row, fields).withColumn("constant", F.col("n_distinct") <= 1)


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per column, each a value present in the column.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per task; its rank
    error is at most ``1 / accuracy`` of the non-missing count.
    """
    arr = F.array(*[F.lit(float(q)) for q in probs])
    row = df.agg(*[F.percentile_approx(_present(c), arr, accuracy).alias(c) for c in cols])
    fields = [(c, [("qs", F.col(c))]) for c in cols]
    long = _unpivot(row, fields)
    return long.select(
        "column",
        F.posexplode(F.arrays_zip(F.lit(arr).alias("q"), F.col("qs").alias("value"))).alias(
            "i", "qv"
        ),
    ).select("column", F.col("qv.q").alias("q"), F.col("qv.value").alias("value"))


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> dict:
    """Pairwise-complete co-moments of all column pairs, from one pass.

    With ``M`` the presence mask and ``X`` the values (missing set to 0), each
    task sums ``M'M``, ``X'M``, ``(X*X)'M`` and ``X'X`` over its Arrow batches
    with NumPy: per pair, the count, sums and sums of squares over the rows
    where both are present, and the cross sums.  One small aggregation adds
    the per-task ``d x d`` blocks; the result size is fixed by ``d``.
    """
    import numpy as np
    import pyarrow as pa

    cols = list(cols)
    d = len(cols)
    sel = df.select(*[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)])
    names = ["n", "sa", "saa", "sab"]

    def partial(batches):
        acc = {k: np.zeros((d, d)) for k in names}
        for b in batches:
            if b.num_rows == 0:
                continue
            x = np.column_stack(
                [b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(d)]
            )
            m = (~np.isnan(x)).astype(float)
            x = np.where(m > 0, x, 0.0)
            acc["n"] += m.T @ m
            acc["sa"] += x.T @ m
            acc["saa"] += (x * x).T @ m
            acc["sab"] += x.T @ x
        ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        for k in names:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * d * d), pa.array(ii.ravel(), pa.int32()),
                 pa.array(jj.ravel(), pa.int32()), pa.array(acc[k].ravel())],
                names=["stat", "i", "j", "value"],
            )

    sums = (
        sel.mapInArrow(partial, "stat string, i int, j int, value double")
        .groupBy("stat", "i", "j")
        .agg(F.sum("value").alias("value"))
    )
    out = {k: np.zeros((d, d)) for k in names}
    for r in sums.collect():
        out[r["stat"]][r["i"], r["j"]] = r["value"]
    return out


def correlation_pairs(df: DataFrame, cols: Sequence[str], lower_only: bool = False) -> DataFrame:
    """Pearson correlation of column pairs over rows where both are present.

    Returns ``col_a, col_b, pos_a, pos_b, n_pairs, corr`` with one-based
    positions.  ``corr`` is null with fewer than two complete pairs or a
    constant column.  With ``lower_only`` only ``pos_a > pos_b`` rows are
    returned, otherwise every ordered pair including the diagonal.
    """
    import math

    cols = list(cols)
    mom = pairwise_moments(df, cols)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if lower_only and i <= j:
                continue
            n = mom["n"][i, j]
            corr = None
            if n >= 2:
                sa, sb = mom["sa"][i, j], mom["sa"][j, i]
                saa, sbb = mom["saa"][i, j], mom["saa"][j, i]
                vaa = saa - sa * sa / n
                vbb = sbb - sb * sb / n
                cov = mom["sab"][i, j] - sa * sb / n
                tiny = 1e-12
                if vaa > tiny * max(saa, 1e-300) and vbb > tiny * max(sbb, 1e-300):
                    corr = 1.0 if i == j else float(max(-1.0, min(1.0, cov / math.sqrt(vaa * vbb))))
            rows.append((a, b, i + 1, j + 1, int(n), corr))
    return df.sparkSession.createDataFrame(
        rows, "col_a string, col_b string, pos_a int, pos_b int, n_pairs bigint, corr double"
    )
