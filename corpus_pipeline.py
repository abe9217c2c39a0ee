"""A training corpus from raw documents, in stages that each write their result.

Language identification drops documents without a language, shared lines go,
one document of each group of near copies stays, sources are mixed to weights,
and the texts are encoded.  A stage takes the documents that the one before has
kept; a failed run can go on from the last written stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import language, line_dedup, mixing, pieces, queries, simhash
from foldwise.session import ship_package
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go."""
    ship_package(spark)
    trees = spark.sparkContext.broadcast(language.learn_languages(docs))
    return docs.where(language.identify(F.col("text"), trees)["language"] != language.UNDETERMINED)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that many documents share stay in one of them."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")  # may hold counts of the same names
    kept = line_dedup.drop_shared_lines(docs.select("doc_id", "text", others))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies.

    The row with the smallest id stays, or the one with the smallest text hash where
    ids are equal or missing.  Rows with an id go before rows without one.
    """
    ship_package(spark)
    # Written with the row numbers, so that they are the same wherever they are read.
    _, rows = write_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash"), "_row")
    groups = simhash.group_near_copies(rows.select("text", order.alias("order")), doc_id="order")
    kept = groups.where(F.col("order") == F.col("component_id")).select("order._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources repeated or thinned to their shares of the words."""
    ship_package(spark)
    return mixing.mix_sources(docs, F.col("place") % 3 + 1)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document with the piece ids of its text."""
    ship_package(spark)
    return docs.withColumn("ids", pieces.encode(F.col("text"), queries.piece_model()))


STAGES = [
    ("language ID", keep_identified),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        _, docs = write_table(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
