"""Grouping spelling variants: words that differ in one letter, led to the commonest form.

The near words of a word are found in a bit-sliced index.  For every position and
letter a bit set over the indexed words says which of them hold that letter there.
Reading a word letter by letter, a few operations on whole bit sets keep three
groups of indexed words up to date: those equal so far, those with one letter
replaced, and those with one letter more, whose positions are shifted by one.

Words one letter apart agree in their first or in their second half.  So each word
is indexed and looked up under both halves only, in blocks of a bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.text import lower_ascii
from foldwise.session import ship_package
from foldwise.sources.sinks import write_table

LETTER_RUN = "[a-zÀ-ÿ]+"
BLOCK_LETTERS = 1 << 17  # letters that one block indexes, and letters that it looks up
LOOKUPS_AT_ONCE = 256


def letter_runs(text: Column) -> Column:
    """The words of a text: unbroken runs of Latin letters, A-Z in lower case; none for null."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(LETTER_RUN), F.lit(0)), F.array())


def _letter_sets(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters at one position, and the bit set of words for each; the last set is empty."""
    letters = np.unique(column)
    held = np.packbits(column == letters[:, None], axis=1)
    return letters, np.vstack([held, np.zeros(held.shape[1], np.uint8)]).view(np.uint64)


def _sets_of(asked: np.ndarray, letters: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """The bit set of each asked letter."""
    at = np.searchsorted(letters, asked)
    found = letters[np.minimum(at, len(letters) - 1)] == asked
    return sets[np.where(found, at, len(letters))]


def near_pairs(indexed: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(asked, indexed)`` of the words that are one letter apart.

    Asked words have the same length; indexed words have it too, or one letter more.
    """
    length = len(asked[0])
    padded = np.append(indexed, np.full(-len(indexed) % 64, "", indexed.dtype)).astype(f"U{length + 1}")
    words = padded.view(np.uint32).reshape(len(padded), length + 1)
    wanted = asked.astype(f"U{length}").view(np.uint32).reshape(len(asked), length)
    longer = np.packbits(words[:, length] != 0).view(np.uint64)
    same = np.packbits((words[:, length] == 0) & (words[:, length - 1] != 0)).view(np.uint64)
    equal = np.full((len(asked), len(longer)), np.iinfo(np.uint64).max, np.uint64)
    replaced, added = np.zeros_like(equal), np.zeros_like(equal)
    here = _letter_sets(words[:, 0])
    for at in range(length):
        after = _letter_sets(words[:, at + 1])
        holds = _sets_of(wanted[:, at], *here)
        added = (added | equal) & _sets_of(wanted[:, at], *after)
        replaced = (replaced & holds) | (equal & ~holds)
        equal &= holds
        here = after
    near = (replaced & same) | ((added | equal) & longer)
    row, place = np.nonzero(near)
    hit, bit = np.nonzero(np.unpackbits(near[row, place].view(np.uint8).reshape(-1, 8), axis=1))
    return row[hit], place[hit] * 64 + bit


def _pairs_in_block(block: pd.DataFrame) -> pd.DataFrame:
    words, looked_up = block["word"].to_numpy(str), block["asked"].to_numpy(bool)
    indexed, asked = np.unique(words[~looked_up]), np.unique(words[looked_up])
    found = []
    for at in range(0, len(asked) if len(indexed) else 0, LOOKUPS_AT_ONCE):
        part = asked[at:at + LOOKUPS_AT_ONCE]
        a, b = near_pairs(indexed, part)
        found.append(np.column_stack([part[a], indexed[b]]))
    return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), str), columns=["a", "b"])


def link_near_words(words: DataFrame) -> DataFrame:
    """Every two distinct words (column ``word``) that are one letter apart, once, as ``a < b``."""
    ship_package(words.sparkSession)
    length, halves = F.length("word"), []
    for asked, shorter in ((True, length), (False, length), (False, length - 1)):
        # ``size`` is the length of the shorter word of a pair.
        front = F.floor(shorter / 2).cast("int")
        halves += [F.struct(F.lit(asked).alias("asked"), shorter.alias("size"), F.lit(side).alias("side"), part.alias("part"))
                   for side, part in ((0, F.substring("word", F.lit(1), front)), (1, F.right("word", shorter - front)))]
    _, keyed = write_table(words.select("word", F.inline(F.array(*halves))).where("size > 0"), "word-halves")
    letters = F.sum("size") / BLOCK_LETTERS
    key = ["size", "side", "part"]
    # A half that many words share is cut into parts, and each part looked up in every other.
    crowded = keyed.where("not asked").groupBy(*key).agg(F.ceil(letters).cast("int").alias("parts")).where("parts > 1")
    sizes = keyed.groupBy("size").agg(F.ceil(letters).cast("int").alias("blocks"))
    placed = keyed.join(crowded, key, "left").join(F.broadcast(sizes), "size")  # one row per word length
    parts = F.coalesce("parts", F.lit(1))
    own, every = F.pmod(F.xxhash64("word"), parts).cast("int"), F.explode(F.sequence(F.lit(0), parts - 1))
    spread = placed.select("word", "asked", "size", "side", "part", "blocks", own.alias("own"), every.alias("other"))
    pair = [F.when(F.col("asked"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "other"), ("other", "own"))]
    blocks = spread.select("word", "asked", "size", F.pmod(F.xxhash64("side", "part", *pair), F.col("blocks")).alias("block"))
    found = blocks.groupBy("size", "block").applyInPandas(_pairs_in_block, "a string, b string")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_spellings(words: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Lead each word to its commonest spelling: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per occurrence in the column ``word``; other columns are
    ignored, and so are null words.  Words shorter than ``min_chars`` or rarer than
    ``min_count`` don't take part.  Near words are one inserted, deleted or replaced
    letter apart.  The ``form`` of a word is its commonest near word (of equally common
    ones the first in code-point order) if that is at least ``ratio`` times as common;
    ``root`` follows the forms to the last one.
    """
    counts = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    _, known = write_table(counts.where(F.col("n") >= min_count), "word-counts")
    links = link_near_words(known.select("word"))
    both_ways = links.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))))
    near = both_ways.join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    leads = -F.col("best.minus_n") >= ratio * F.col("n")
    _, formed = write_table(known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    # Each step multiplies the count, so the commonest word bounds the steps; every round doubles them.
    most = formed.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(max(most / min_count, 1), ratio)))
    ups = formed.where("form is not null").select("word", F.col("form").alias("up"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = ups.select(F.col("word").alias("up"), F.col("up").alias("next"))
        ups = ups.join(further, "up", "left").select("word", F.coalesce("next", "up").alias("up"))
    return formed.join(ups, "word", "left").select("word", "form", F.coalesce("up", "word").alias("root"), "n", "n_near", "form_n")
