"""Piece encoding against the tokenizer library; languages and chat roles on held-out rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import chat, language, pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_texts_encode_like_the_library(library):
    encoder, draw = pieces.Encoder(pieces.read_model(MODEL)), random.Random(3)
    known = [library.id_to_piece(n).replace("▁", " ") for n in range(259, 32000)]
    texts = [" " * n + tail for n in range(40) for tail in ("", "x", "\n", "é漢")]
    texts += ["".join(draw.choices(known, k=draw.randint(1, 6))) for _ in range(3000)]
    texts += ["".join(draw.choices("aeinrst  \n\t(){}=-_é▁", k=draw.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text), text


def test_documents_encode_and_decode(docs, no_docs, library):
    model = pieces.read_model(MODEL)
    coded = docs.select("text", pieces.encode(F.col("text"), model).alias("ids"))
    for row in coded.select("*", pieces.decode(F.col("ids"), model).alias("decoded")).collect():
        ids = library.encode(row["text"] or "")
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)
    assert no_docs.select(pieces.encode(F.col("text"), model)).isEmpty()
    for row in docs.select("text", pieces.encode_and_decode(F.col("text"), model).alias("coded")).collect():
        ids = library.encode(row["text"] or "")
        assert (row["coded"]["ids"], row["coded"]["decoded"]) == (ids, library.decode(ids))


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    trees = spark.sparkContext.broadcast(language.learn_languages(docs.where("doc_id % 5 != 0"), sample_docs=40))
    found = docs.where("doc_id % 5 = 0").select("lang", language.identify(F.col("text"), trees).alias("found"))
    assert found.where("lang = found.language").count() > 0.99 * found.count()


def test_texts_without_letters_have_no_language(spark, docs, no_docs):
    trees = spark.sparkContext.broadcast(language.learn_languages(docs))
    texts = spark.createDataFrame([(None,), ("",), ("12 * 3!",), ("the rain",)], "text string")
    found = [tuple(r[0]) for r in texts.coalesce(1).select(language.identify(F.col("text"), trees)).collect()]
    assert found[:3] == [("und", 0.0)] * 3 and found[3][0] == "en" and 0 < found[3][1] <= 1
    untaught = spark.sparkContext.broadcast(language.learn_languages(no_docs))
    assert docs.where(language.identify(F.col("text"), untaught)["language"] != "und").isEmpty()


# Turns made up for the tests.
TURNS = [(c, n, ("user", "assistant")[n % 2], ("Why is it so?", "It is so because of many things. " * 9)[n % 2])
         for c in range(20) for n in range(6)]
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_roles_come_back_from_text_and_order(spark):
    turns = spark.createDataFrame(TURNS, TURN_SCHEMA)
    model = chat.learn_roles(turns)
    found = chat.recover_roles(turns.union(turns), model)
    assert {(r["conv_id"], r["turn"]): r["role"] for r in found.collect()} == {(c, n): role for c, n, role, _ in TURNS}
    assert found.count() == len(TURNS)
    odd = [(1, None, None, "System: be brief"), (1, 1, None, "User: hello"), (1, 2, None, None), (None, 1, None, "")]
    rendered = chat.recover_roles(spark.createDataFrame(odd, TURN_SCHEMA), model).collect()
    assert len(rendered) == 4
    assert "<|user|>\nhello\n<|end|>\n" in {r["rendered"] for r in rendered}
    assert chat.recover_roles(turns.limit(0), chat.learn_roles(turns.limit(0))).isEmpty()


def test_long_transcripts_do_not_depend_on_blocks(spark, monkeypatch):
    turns = spark.createDataFrame([(1, n, *TURNS[n % 6][2:]) for n in range(100)], TURN_SCHEMA)
    model = chat.learn_roles(turns)
    whole = chat.recover_roles(turns, model).select("turn", "role").collect()
    monkeypatch.setattr(chat, "BLOCK_TURNS", 7)
    assert sorted(chat.recover_roles(turns, model).select("turn", "role").collect()) == sorted(whole)
