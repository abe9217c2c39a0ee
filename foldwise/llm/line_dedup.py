"""Removing lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.text import let
from foldwise.session import ship_package
from foldwise.sources.sinks import write_table


def long_line_keys(text: Column, min_chars: int) -> Column:
    """Position and 128-bit hash of each line of at least ``min_chars`` characters.

    A line is taken without ASCII blanks at its ends and with A-Z lower-cased.
    """

    @F.arrow_udf("array<struct<at: int, key: binary>>")
    def keys_of_batch(texts: pa.Array) -> pa.Array:
        at, keys, ends = [], [], [0]
        for whole in texts.cast(pa.binary()).to_pylist():
            for n, line in enumerate((whole or b"").split(b"\n")):
                line = line.strip().lower()  # on bytes, both know ASCII only
                if len(line) >= min_chars and len(line.decode(errors="replace")) >= min_chars:
                    at.append(n)
                    keys.append(xxhash.xxh3_128_digest(line))
            ends.append(len(at))
        pairs = pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(keys, pa.binary())], ["at", "key"])
        return pa.ListArray.from_arrays(pa.array(np.array(ends, np.int32)), pairs)

    return keys_of_batch(text)


def drop_shared_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_docs: int = 5, min_chars: int = 40
) -> DataFrame:
    """Keep lines that many documents share only where the largest id holds them.

    Lines are compared without blanks at their ends and without the case of
    A-Z.  A line of at least ``min_chars`` characters found in at least
    ``min_docs`` distinct documents goes from all of them but the one with the
    largest id, which keeps every place of it.

    Returns ``docs`` with the shortened ``text`` and two new columns,
    ``n_lines`` (before dropping) and ``n_dropped``.  A null text counts as
    empty, one empty line.  Rows with the same id count as one document; rows
    without an id are neither counted nor changed.  Existing columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    ship_package(docs.sparkSession)
    # Rows that share an id may differ in text, so positions belong to the pair.
    text_key = F.xxhash64(F.col(text))
    _, long_lines = write_table(
        docs.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("_id"), text_key.alias("_text"),
                F.explode(long_line_keys(F.col(text), min_chars)).alias("_line"))
        .select("_id", "_text", "_line.at", "_line.key"), "line-keys")
    _, shared = write_table(  # small, and apart from the counting, so that a hot line's join can be split
        long_lines.groupBy("key").agg(F.count_distinct("_id").alias("n_docs"), F.max("_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs), "shared-lines")
    dropped = (
        long_lines.join(shared, "key").where(F.col("_id") < F.col("keeper"))
        .groupBy("_id", "_text").agg(F.collect_set("at").alias("_dropped")))
    # The user's other columns travel in one, so that no name can clash.
    row = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("_id"), text_key.alias("_text"))
    whole, gone = F.coalesce(F.col("row")[text], F.lit("")), F.col("_dropped")
    kept = let(F.split(whole, "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda at: lines[at]))
    new = {
        text: F.when(gone.isNull(), whole).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.size(F.split(whole, "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size(gone), F.lit(0)).cast("long"),
    }
    names = [*docs.columns, *(name for name in new if name not in docs.columns)]
    return row.join(dropped, ["_id", "_text"], "left").select(*[new.get(name, F.col("row")[name]).alias(name) for name in names])
