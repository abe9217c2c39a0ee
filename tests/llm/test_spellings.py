"""Spelling groups against comparing every word with every other."""

import random
from collections import Counter

import pytest

from foldwise.llm import spellings


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1:] == a for n in range(len(b)))


def plain_groups(words, min_chars=6, min_count=5, ratio=5):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= min_chars and c >= min_count}
    near = {w: [o for o in n if one_letter_apart(w, o)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_words(seed, letters, count):
    """Invented words with chains of mistakes, each rarer than the last, and ties."""
    draw = random.Random(seed)
    words = []
    for _ in range(count):
        word, times = "".join(draw.choices(letters, k=draw.randint(5, 12))), draw.choice((5, 26, 150, 800))
        while times >= 5:
            words += [word] * times
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", draw.choice(letters), word[at] + draw.choice(letters)]) + word[at + 1:]
            times //= draw.choice((1, 5, 6)) + (times < 10) * 9
    return words


@pytest.mark.parametrize("block_letters", [spellings.BLOCK_LETTERS, 200])
def test_groups_equal_a_plain_search(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spellings, "BLOCK_LETTERS", block_letters)  # small blocks split the halves that many words share
    # Two letters only give words many near words and repeated letters.
    words = [*made_words(1, "abcdefghijklmnopqrstuvwxyzéß", 60), *made_words(2, "ab", 60), None, "", "short"]
    got = spellings.group_spellings(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in got.collect()} == plain_groups(words)


def test_words_of_texts(docs, crowded, no_docs):
    from pyspark.sql import functions as F

    made = docs.sparkSession.createDataFrame([("Ünï Café's ÀB×c÷d\n漢x Z",), (None,), ("",)], "text string")
    runs = [r[0] for r in made.select(spellings.letter_runs(F.col("text"))).collect()]
    # Only A-Z become small letters; the two signs lie between the accented letters.
    assert runs == [["Ünï", "café", "s", "Àb×c÷d", "x", "z"], [], []]
    assert spellings.group_spellings(no_docs.select(F.col("text").alias("word"))).isEmpty()
    words = crowded.select("*", F.explode(spellings.letter_runs(F.col("text"))).alias("word"))
    assert {r["word"] for r in spellings.group_spellings(words).collect()} >= {"notice", "stands"}
