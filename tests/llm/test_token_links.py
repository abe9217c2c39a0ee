"""Aligned tokens of two tokenizers against a plain version that encodes whole texts."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from foldwise.llm import token_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def models():
    return token_links.TokenizerPair.read(*FILES)


@pytest.fixture(scope="module")
def tokenized():
    """A function that gives the ids and token ends of a text by each tokenizer, or None where the text isn't given back."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    to_text = decoders.ByteLevel()

    def encode(text):
        if not text:
            return None
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        # Of a token's letters each stands for one byte.
        a_ends = list(accumulate(map(len, a.tokens)))
        sizes = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        whole = " " + text
        if to_text.decode(a.tokens) != whole or " " + second.decode(b) != whole or sum(sizes) != len(whole.encode()):
            return None
        return a.ids, a_ends, b, list(accumulate(sizes))

    return encode


def plain_alignment(texts, encode):
    """Expected rows by position, comparing every token with every token."""
    shapes, counts = [], Counter()
    for text in texts:
        coded = encode(text)
        if coded is None:
            shapes.append(None)
            continue
        a, a_ends, b, b_ends = coded
        links = [(x, y) for x, s, e in zip(a, [0, *a_ends], a_ends) for y, t, f in zip(b, [0, *b_ends], b_ends) if s < f and t < e]
        cuts = [0, *sorted(set(a_ends) & set(b_ends))]
        groups = [",".join(str(x) for x, e in zip(a, a_ends) if lo < e <= hi) + "|" + ",".join(str(y) for y, e in zip(b, b_ends) if lo < e <= hi)
                  for lo, hi in zip(cuts, cuts[1:])]
        counts.update(links)
        shapes.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if s is None else (
        s[0], s[1], len(s[2]), len(s[3]), sum(counts[p] == most[p[1]] for p in s[3]), sum(counts[p] for p in s[3]),
        hashlib.sha256(";".join(s[2]).encode()).hexdigest()) for s in shapes], counts


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
# Invented for the test: special tokens as plain text, other scripts, odd blanks and marks next to words.
TEXTS = ["<|endoftext|> and </s><s>", "naïve café—déjà vu…", "漢字 and かな, mixed", "a\n\n\nb \n c\t\td", " leading and trailing ", "x=1;y+=2 // code()",
         "don't we'll I'M", "▁ marks", " hard blanks　", "1234567890" * 5, "😀😀 ok", "\r\nline\r\n", "word,word.word", "the the the the", " ", "\n"]


def test_rows_equal_a_plain_alignment(spark, docs, models, tokenized):
    made = spark.createDataFrame([(100 + n, text, None, None) for n, text in enumerate(TEXTS)], docs.schema)
    every = docs.where("length(text) < 1000 or text is null").unionByName(made)
    rows = every.select("doc_id", "text").collect()
    want, _ = plain_alignment([r["text"] for r in rows], tokenized)
    got = token_links.align_tokens(every, models).collect()
    assert Counter((r["doc_id"], *w) for r, w in zip(rows, want)) == Counter((r["doc_id"], *(r[c] for c in COLUMNS)) for r in got)


def test_pair_counts_over_dense_and_sparse_bitmaps(spark, models, tokenized):
    # Pairs of 2,400 documents are held as plain bit sets, those of 1,200 as positions.
    texts = ["the cat", "the cat the cat the cat", "a dog"] * 1200
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    _, counts = plain_alignment(texts, tokenized)
    index = token_links.index_links(docs, models)
    assert {r[0] for r in index.where("bitmap is not null").select(F.length("bitmap")).collect()} == {2400, token_links.BITSET_BYTES}
    pairs = {(r["a"], r["b"]): r for r in token_links.count_pairs(index).collect()}
    assert {p: r["n_links"] for p, r in pairs.items()} == counts
    assert max(r["n_docs"] for r in pairs.values()) == 2400


def test_odd_tables(crowded, no_docs, models):
    rows = token_links.align_tokens(crowded, models).collect()
    assert len(rows) == crowded.count()
    assert all(r["n_links"] == 0 and r["groups_sha256"] == "" for r in rows if r["doc_id"] in (3, 4))
    assert next(r for r in rows if r["doc_id"] == 7)["n_a"] >= 30_000
    assert token_links.align_tokens(no_docs, models).isEmpty()
