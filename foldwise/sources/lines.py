"""Landed measurement files: raw text lines parsed into typed rows.

Each landed line is ``(line_id, source, file_name, line_no, line, loaded_at)``.
Files can be loaded more than once; the current line of a ``(file_name,
line_no)`` is the one with the latest ``loaded_at``, ties to the larger
``line_id``.  Parsing is pure column expressions (split, trim, a strict number
pattern), and every non-blank line either parses or goes to quarantine with a
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numbers import DECIMAL_PATTERN
from foldwise.sources.tables import AIRFOIL_MEASURES, NAVAL_MEASURES

# Field layout per source: names in file order and how fields are separated.
LAYOUTS = {
    "airfoil": {"names": AIRFOIL_MEASURES, "split": "\t", "outer": "^ +| +$"},
    "naval": {"names": NAVAL_MEASURES, "split": "[ \t]+", "outer": "^[ \t]+|[ \t]+$"},
}
KEY = ["file_name", "line_no"]


def current_lines(lines: DataFrame) -> DataFrame:
    """The current load of each file line: latest ``loaded_at``, then larger ``line_id``.

    An aggregate with map-side combining, so a file loaded many times, or one
    very large file, never gathers in a single task.
    """
    kept = lines.groupBy(*KEY).agg(
        F.max(F.struct("loaded_at", "line_id", "line", "source")).alias("k")
    )
    return kept.select(*KEY, "k.source", "k.line_id", "k.loaded_at", "k.line")


def cleaned_text(line: Column, source: str) -> Column:
    """Drop one trailing carriage return, then the outer blanks."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.regexp_replace(no_cr, LAYOUTS[source]["outer"], "")


def parse_lines(current: DataFrame, source: str) -> DataFrame:
    """Add ``vals`` (the parsed numbers, in field order) and ``reason``.

    ``reason`` is null for a valid line, ``blank`` for an empty one,
    ``field_count`` for a wrong number of fields and ``not_a_number`` when a
    field is not a plain decimal number (NaN, inf, ``1,5``, ``-``, ``?``, words).
    """
    layout = LAYOUTS[source]
    n = len(layout["names"])
    text = cleaned_text(F.col("line"), source)
    fields = F.transform(F.split(text, layout["split"], -1), lambda f: F.trim(f))
    all_numbers = F.forall(fields, lambda f: f.rlike(DECIMAL_PATTERN))
    reason = (
        F.when(text == "", F.lit("blank"))
        .when(F.size(fields) != n, F.lit("field_count"))
        .when(~all_numbers, F.lit("not_a_number"))
    )
    vals = F.transform(fields, lambda f: f.cast("double"))
    return current.withColumn("reason", reason).withColumn(
        "vals", F.when(reason.isNull(), vals)
    )


def typed_rows(parsed: DataFrame, source: str) -> DataFrame:
    """Valid lines as one typed column per field."""
    names = LAYOUTS[source]["names"]
    ok = parsed.filter(F.col("reason").isNull())
    return ok.select(
        *KEY, *[F.col("vals")[i].alias(name) for i, name in enumerate(names)], "loaded_at"
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Non-blank lines that failed, with their reason."""
    bad = parsed.filter(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
    return bad.select(*KEY, "line", "reason")
