"""The corpus operators applied to whole tables, one compact row per document or page."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import chat, exact_dedup, language, licenses, line_dedup, mixing, outliers, pieces, simhash, token_links, urls
from foldwise.session import ship_package
from foldwise.sources.tables import read_table

# URL rules of the page filter: host, path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def piece_model() -> pieces.PieceModel:
    return pieces.read_model(posixpath.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to piece ids and decode them again."""
    ship_package(spark)
    coded = read_table(spark, data_dir, "documents").select("doc_id", pieces.encode_and_decode(F.col("text"), piece_model()).alias("coded"))
    ids = F.col("coded.ids")
    return coded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that at least five documents share from all but one of them."""
    ship_package(spark)
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all but the first of the documents with the same text."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge documents by repetition rules and as outliers of their language and source."""
    judged = outliers.judge_texts(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints are linked by small differences."""
    ship_package(spark)
    return simhash.group_near_copies(read_table(spark, data_dir, "documents"))


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the role of every chat turn from text and order alone, and render it.

    Roles are learned from four fifths of the conversations; the stored roles of
    the others take no part.
    """
    ship_package(spark)
    turns = read_table(spark, data_dir, "conversations")
    held_out = F.crc32(F.coalesce(F.col("conv_id").cast("string"), F.lit(""))) % 5 == 0
    found = chat.recover_roles(turns, chat.learn_roles(turns.where(~held_out)))
    return found.select("conv_id", "turn", held_out.alias("held_out"), "role", "rendered")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every document, learned from four fifths of them."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trees = spark.sparkContext.broadcast(language.learn_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), trees).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.certainty").alias("score"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources, weighing them 1, 2, 3 in turn."""
    ship_package(spark)
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), F.col("place") % 3 + 1)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that documents name."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("detections", lambda d: d["base"])
    starts = found.select("doc_id", "n_words", "labels", "certainty", F.transform(base, lambda d: d["start"]).alias("starts"),
                          F.array_distinct(F.transform(base, lambda d: d["label"])).alias("base_labels"))
    return starts.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", "labels")), ",").alias("labels"),
        F.col("certainty").alias("score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by rules and by the list of pages on unwanted hosts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    blocked = pages.where(urls.on_unwanted_host(F.col("url")))
    return urls.judge_urls(pages, rules, blocked)


def linked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary and a piece model over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    models = token_links.TokenizerPair.read(posixpath.join(folder, "byte_bpe_50k.json"), posixpath.join(folder, "piece_bpe_32k.model"))
    return token_links.align_tokens(read_table(spark, data_dir, "documents"), models)
