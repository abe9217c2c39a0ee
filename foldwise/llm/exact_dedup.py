"""Finding documents with the same text by grouping their digests in rounds.

Each partition's digests start as one run.  A run's number and a digest are both
strings of bits, and each round replaces some bits of the run's number by bits of
the digest, then groups equal digests with the same run number.  So a text with
millions of copies passes through a tree of small groups and no task ever gathers
them.  After the last round a digest's own bits name its run, and all its copies
have met.  Runs are only numbers to group by: they are neither sorted nor merged in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.text import BLANK_RUN
from foldwise.sources.sinks import write_table

ROUNDS = 2
BITS = 3  # replaced in each round: up to eight runs meet at a time


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row for each digest: its smallest ``id`` and number of rows ``n``.

    ``digests`` has the columns ``digest`` (binary), ``length`` and ``id``.
    Rows merge only where both digest and text length agree.
    """
    place = F.conv(F.hex(F.substring("digest", 1, 2)), 16, 10).cast("int")
    runs = digests.select(
        F.pmod(F.spark_partition_id(), F.lit(1 << ROUNDS * BITS)).alias("run"),
        "digest", "length", "id", F.lit(1).cast("long").alias("n"))
    for turn in range(ROUNDS):
        mask = ((1 << BITS) - 1) << turn * BITS
        met = F.col("run").bitwiseAND(F.lit(~mask)).bitwiseOR(place.bitwiseAND(F.lit(mask)))
        runs = (runs.withColumn("run", met).groupBy("run", "digest", "length")
                .agg(F.min("id").alias("id"), F.sum("n").alias("n")))
    return runs.drop("run")


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Name for each document the one that stands for all with its text.

    Texts are the same when they agree after every run of ASCII blanks becomes
    one space; a null text counts as empty.  Returns one row per document with
    ``doc_id``, ``keep_id`` (the smallest id with that text), ``group_size``,
    ``kept`` and ``text_sha256``.  Rows that repeat an id with its text are the
    same document, and all are marked as kept when it is; a row without an id
    is kept only when no row with its text has one.  Other columns are left
    out: join the result to the documents by id to filter them.
    """
    normal = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANK_RUN, " ")
    # Written once, so that whole texts are read and hashed a single time.
    _, digests = write_table(
        docs.select(F.col(doc_id).alias("id"), normal.alias("normal"))
        .select("id", F.unhex(F.sha2("normal", 256)).alias("digest"), F.length("normal").alias("length")),
        "text-digests")
    groups = merge_runs(digests).select(
        "digest", "length", F.col("id").alias("keep_id"), F.col("n").alias("group_size"))
    return digests.join(groups, ["digest", "length"]).select(
        F.col("id").alias(doc_id), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
