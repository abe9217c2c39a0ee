"""Fingerprints against the exact generalised Jaccard similarity of word shingles."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from foldwise.llm import weighted_samples


def shingles(text, width=weighted_samples.SHINGLE_WORDS):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    width = min(width, len(words))
    return Counter(tuple(words[n:n + width]) for n in range(len(words) - width + 1)) if words else Counter()


def similarity(one, other):
    either = sum((one | other).values())
    return sum((one & other).values()) / either if either else 1.0


def test_likeness_estimates_the_exact_similarity(spark):
    draw = random.Random(5)
    pairs = []
    for _ in range(200):
        # Few different words, so that shingles repeat and weights differ.
        words = draw.choices("ab", k=draw.randint(5, 300))
        cut = draw.randint(0, len(words))
        pairs.append((" ".join(words), " ".join(words[:cut] + draw.choices("abc", k=len(words) - cut))))
    made = spark.createDataFrame(pairs, "one string, other string")
    rows = made.select("*", weighted_samples.likeness(
        weighted_samples.fingerprint(F.col("one")), weighted_samples.fingerprint(F.col("other"))).alias("likeness")).collect()
    misses = np.array([r["likeness"] - similarity(shingles(r["one"]), shingles(r["other"])) for r in rows])
    spread = 0.5 / weighted_samples.SLOTS ** 0.5
    assert abs(misses.mean()) < spread / 2 and misses.std() < 1.3 * spread and abs(misses).max() < 5 * spread


def test_weights_count_by_how_often_terms_occur():
    # Sampling each distinct term once would call these two alike.
    terms = np.arange(1, 60, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, ten = (weighted_samples.sample_terms(terms, np.full(len(terms), n)) for n in (1, 10))
    assert abs(np.mean(one == ten) - 0.1) < 0.15


def test_odd_texts(docs, crowded, no_docs):
    prints = [(r["text"], r["print"]) for r in crowded.select("text", weighted_samples.fingerprint(F.col("text")).alias("print")).collect()]
    digits = weighted_samples.HEX_DIGITS * weighted_samples.SLOTS
    by_words = {}
    for text, made in prints:
        assert len(made) == digits and (set(made) == {"0"}) == (not shingles(text))
        assert by_words.setdefault(" ".join((text or "").lower().split()), made) == made
    assert no_docs.select(weighted_samples.fingerprint(F.col("text"))).isEmpty()


def test_long_texts_are_taken_whole():
    words = [str(n) for n in range(20 * weighted_samples.TERMS_AT_ONCE)]
    whole, half = (weighted_samples.sample_terms(*weighted_samples.weighted_terms(" ".join(part))) for part in (words, words[:len(words) // 2]))
    assert abs(np.mean(whole == half) - 0.5) < 0.2
