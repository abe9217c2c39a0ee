"""Quality rules that learn what is normal for each language and source.

Counts over a text become a vector of four statistics.  For each language and
source, a minimum covariance determinant estimate finds the centre and spread
of the bulk of its texts: fit a normal distribution, keep the nearest three
quarters, fit again.  A text far outside that spread is rejected.  Groups too
small for an estimate of their own are judged by that of their language, or of
all texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.text import let, words_of
from foldwise.sources.sinks import write_table

WINDOW_WORDS = 5
SYMBOLS = r"[#*$%&|<>]"

CORE_SHARE = 0.75  # of a group's texts that the estimate rests on
# Variance of normal data over that of its nearest 75% in four dimensions.
CORE_FACTOR = 1.486
LEAST_TEXTS = 20  # that an estimate of a group's own needs: five for each statistic
STEPS = 4  # refits; each lowers the determinant, most of it in the first
NOISE = 0.05  # standard deviation that every statistic has at least
SHORT_CHARS = 200  # a text of this length counts with half its distance
LIMIT = 25.0  # squared distance; a normal vector exceeds it once in twenty thousand


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five which the text holds more than once."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW_WORDS), lambda n: F.xxhash64(*(h[n + k] for k in range(WINDOW_WORDS)))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, n: F.struct(h.alias("hash"), n.alias("at"))))
        repeated = let(ordered, lambda o: F.transform(o, lambda x, n: F.when(
            (F.get(o, n - 1)["hash"] == x["hash"]) | (F.get(o, n + 1)["hash"] == x["hash"]), x["at"])))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(F.sort_array(F.array_compact(repeated)), start, lambda seen, at: F.struct(
            (at + WINDOW_WORDS).alias("end"),
            (seen["words"] + at + WINDOW_WORDS - F.greatest(seen["end"], at)).alias("words")))["words"]

    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def text_counts(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Counts over each text, next to the columns ``keep``; null counts as empty.

    ``n_words`` and ``word_chars`` (blanks part words), ``n_symbols``,
    ``n_capitals``, ``n_dup_lines`` (lines with a word that equal an earlier one)
    and ``n_repeat_words``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    read = docs.select(*keep, whole.alias("_text"), words_of(whole).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }
    return read.select(*keep, *(c.cast("long").alias(name) for name, c in counts.items()))


def _statistics() -> list[Column]:
    """Four transformed statistics, each spread about evenly over its range."""
    chars, words = F.greatest(F.lit(1), F.col("word_chars")), F.greatest(F.lit(1), F.col("n_words"))
    angle = lambda share: F.asin(F.sqrt(F.least(F.lit(1.0), share)))
    return [angle(F.col("n_symbols") / chars), angle(F.col("n_capitals") / chars), F.col("n_repeat_words") / words,
            F.log(chars / words)]


def _with_distance(rows: DataFrame, fits: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group's fit."""
    named = fits.select(*(F.col(g).alias(f"_{g}") for g in by), *(c for c in fits.columns if c not in by))
    same = F.lit(True)
    for g in by:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    joined = rows.join(named, same, "left")
    for i in range(n):  # forward substitution through the Cholesky factor
        known = sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    distance = sum(F.col(f"z{i}") * F.col(f"z{i}") for i in range(n))
    return joined.select(*rows.columns, distance.alias("distance"))


def _fit(core: DataFrame, by: Sequence[str], n: int, factor: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of ``x0``, ``x1``, ... per group."""
    pairs = [(i, k) for i in range(n) for k in range(i + 1)]
    fit = core.groupBy(*by).agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(n)),
        *((F.covar_pop(f"x{i}", f"x{k}") * factor + (NOISE ** 2 if i == k else 0.0)).alias(f"c{i}{k}") for i, k in pairs))
    for i, k in pairs:
        rest = F.col(f"c{i}{k}") - sum((F.col(f"l{i}{j}") * F.col(f"l{k}{j}") for j in range(k)), F.lit(0.0))
        fit = fit.withColumn(f"l{i}{k}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == k else rest / F.col(f"l{k}{k}"))
    return fit.drop(*(f"c{i}{k}" for i, k in pairs))


def robust_distances(rows: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    """Squared distance of the vectors ``x0`` to ``x{n-1}`` from the bulk of their group.

    Starts from the rows near the medians and refits ``STEPS`` times.  Null group
    values are a group of their own; a group of one row has distance 0.
    """
    medians = rows.groupBy(*by).agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(n)))
    fits = medians.select(
        *by, *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(n)),
        *(((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35 + NOISE if i == k else F.lit(0.0)).alias(f"l{i}{k}")
          for i in range(n) for k in range(i + 1)))
    for _ in range(STEPS):
        measured = _with_distance(rows, write_table(fits, "group-fits")[1], by, n)
        limits = measured.groupBy(*by).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        named = limits.select(*(F.col(g).alias(f"_{g}") for g in by), "limit")
        near = F.col("distance") <= F.col("limit")
        for g in by:
            near = near & F.col(g).eqNullSafe(F.col(f"_{g}"))
        fits = _fit(measured.join(named, near, "left_semi"), by, n, CORE_FACTOR)
    return _with_distance(rows, write_table(fits, "group-fits")[1], by, n)


def _with_groups(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repeat each row for every ``group`` whose estimate it takes part in.

    ``judged_here`` marks the one that judges it: the smallest with at least
    ``LEAST_TEXTS`` rows, leaving out the last columns of ``by`` one by one, or all rows.
    """
    def wider(left_out: int) -> Column:
        kept = len(by) - left_out
        return F.struct(F.lit(left_out).alias("left_out"), *(F.when(F.lit(n < kept), F.col(g)).alias(g) for n, g in enumerate(by)))

    groups = F.explode(F.array(*map(wider, range(len(by) + 1)))).alias("group")
    _, sizes = write_table(rows.groupBy(wider(0).alias("own")).count(), "group-sizes")
    each = sizes.select("own", "count", "own.*").select("own", "count", groups)
    large = each.groupBy("group").agg(F.sum("count").alias("n")).where(
        (F.col("n") >= LEAST_TEXTS) | (F.col("group.left_out") == len(by))).select("group")
    _, judges = write_table(each.join(large, "group").groupBy("own").agg(F.min("group").alias("judge")), "group-judges")
    judged = rows.withColumn("own", wider(0)).join(judges, "own").select(*rows.columns, "judge", groups)
    used = judges.select(F.col("judge").alias("group")).distinct()
    return judged.join(used, "group", "left_semi").select(*rows.columns, "group", (F.col("group") == F.col("judge")).alias("judged_here"))


def judge_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``distance`` and ``kept``.

    A text fails outright with fewer than ten words, or when more than a fifth
    of its words lie in repeated windows.  Others are kept unless they are
    outliers among the texts of their language and source.  With fewer than
    ``LEAST_TEXTS`` such texts, they are compared with all texts of their language
    (the first column of ``by``), and with all texts if these are too few as well.
    The distance of a short text counts less, as its statistics are less certain.
    """
    _, counts = write_table(text_counts(docs, [doc_id, *by], text), "text-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = counts.withColumn("base_failed", failed)
    vectors = [c.alias(f"x{i}") for i, c in enumerate(_statistics())]
    _, passed = write_table(judged.where(~failed).select("*", *vectors), "text-statistics")
    _, grouped = write_table(_with_groups(passed, by), "grouped-statistics")
    certain = F.col("word_chars") / (F.col("word_chars") + SHORT_CHARS)
    measured = robust_distances(grouped, ["group"], len(vectors)).where("judged_here").withColumn("distance", F.col("distance") * certain)
    columns = [*judged.columns, "distance"]
    return (measured.select(*columns, (F.col("distance") <= LIMIT).alias("kept"))
            .union(judged.where(failed).select("*", F.lit(None).cast("double"), F.lit(False))))
