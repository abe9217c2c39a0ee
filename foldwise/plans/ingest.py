"""Batch ingest of landed airfoil and naval lines into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources import lines as L
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import read_table


def ingest(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Parse one source's current lines; write the typed rows and the quarantine."""
    raw = read_table(spark, data_dir, "raw_lines").filter(F.col("source") == source)
    parsed = L.parse_lines(L.current_lines(raw), source)
    write_table(L.quarantine(parsed), f"{source}_quarantine")
    _, typed = write_table(L.typed_rows(parsed, source), f"{source}_typed")
    names = L.LAYOUTS[source]["names"]
    return typed.select(*L.KEY, *names, "loaded_at")


def ingest_airfoil_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed airfoil measurements from the current load of each landed line."""
    return ingest(spark, data_dir, "airfoil")


def ingest_naval_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 18-column naval states from the current load of each landed line."""
    return ingest(spark, data_dir, "naval")


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _ingest_sql(source: str, split_expr: str, outer: str, names: list[str]) -> str:
    cols = ", ".join(f"CAST(f[{i + 1}] AS DOUBLE) AS {n}" for i, n in enumerate(names))
    return f"""
WITH cur AS (
  SELECT file_name, line_no, arg_max(line, (loaded_at, line_id)) AS line,
         max(loaded_at) AS loaded_at
  FROM raw_lines WHERE source = '{source}' GROUP BY file_name, line_no
), t AS (
  SELECT *, regexp_replace(regexp_replace(line, '\\r$', ''), '{outer}', '', 'g') AS text FROM cur
), p AS (
  SELECT *, list_transform({split_expr}, lambda x: trim(x)) AS f FROM t
)
SELECT file_name, line_no, {cols}, loaded_at FROM p
WHERE text <> '' AND len(f) = {len(names)}
  AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '{_NUMBER}')))
"""


INGEST_AIRFOIL_LINES_SQL = _ingest_sql(
    "airfoil", "string_split(text, chr(9))", "^ +| +$", L.LAYOUTS["airfoil"]["names"]
)
INGEST_NAVAL_LINES_SQL = _ingest_sql(
    "naval", "regexp_split_to_array(text, '[ \\t]+')", "^[ \\t]+|[ \\t]+$", L.LAYOUTS["naval"]["names"]
)
