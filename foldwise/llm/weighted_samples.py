"""Document fingerprints whose likeness estimates the generalised Jaccard similarity.

A text is a set of weighted terms: its word shingles, weighted by how often they
occur.  Consistent weighted sampling (Ioffe, 2010) draws one term per slot.  Each
term and slot has two gamma variates and an offset of its own, derived from the
term's hash alone: the first rounds the weight down to a random grid, the second,
scaled by the grid point, competes for the slot.  Two texts then draw the same
term at the same grid point with the probability sum(min) / sum(max) over their
weights, so the share of equal slots estimates that similarity.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foldwise.session import ship_package

SLOTS = 128  # the estimate's standard error is at most 0.5 / sqrt(SLOTS)
SHINGLE_WORDS = 5
TERMS_AT_ONCE = 512  # bounds the memory that one text takes
HEX_DIGITS = 4  # per slot

TABLE_ROWS = 1 << 14  # rows of variates; a term's hash picks one row of each table
TABLE_SEED = 20100

# Powers of an odd 64-bit number (the golden ratio's fraction) tell a shingle's places apart.
_GOLDEN = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grid steps and arrivals, gamma(2, 1), and uniform offsets: one row per hash, one column per slot."""
    draw = np.random.RandomState(TABLE_SEED)  # its streams never change between releases
    shape = (TABLE_ROWS, SLOTS)
    return (draw.standard_gamma(2, shape).astype(np.float32), draw.standard_gamma(2, shape).astype(np.float32),
            draw.random_sample(shape).astype(np.float32))


@lru_cache(maxsize=1)
def _first_points() -> np.ndarray:
    """What an arrival is scaled by for weight 1, whose grid point is always 0."""
    steps, _, offsets = _variates()
    return np.exp(-steps * (1 - offsets))


def weighted_terms(text: str | None, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct shingles, and how often each occurs."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    shingles = sum(hashes[k:k + count] * np.uint64(pow(_GOLDEN, k + 1, 1 << 64)) for k in range(width))
    return np.unique(shingles, return_counts=True)


def _race(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest scaled arrival of every slot, and a 16-bit number of the term and grid point behind it."""
    steps, arrivals, offsets = _variates()
    rows = (terms >> np.uint64(20)).astype(np.int64) % TABLE_ROWS
    scaled = arrivals[(terms >> np.uint64(40)).astype(np.int64) % TABLE_ROWS]
    scaled *= _first_points()[rows]
    point = np.zeros((len(terms), SLOTS), np.uint8) if (weights > 1).any() else None
    if point is not None:
        often = np.flatnonzero(weights > 1)
        step, offset = steps[rows[often]], offsets[rows[often]]
        reached = np.floor(np.log(weights[often].astype(np.float32))[:, None] / step + offset)
        scaled[often] *= np.exp(-step * reached)
        point[often] = reached.astype(np.int64) & 0xFF
    first, slots = scaled.argmin(axis=0), np.arange(SLOTS)
    names = terms[first] & np.uint64(0xFFFF)
    if point is not None:
        names ^= point[first, slots].astype(np.uint64) * np.uint64(0x9E37) & np.uint64(0xFFFF)
    return scaled[first, slots], names


def sample_terms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The draw of every slot as a 16-bit number; all zero without terms."""
    best, names = np.full(SLOTS, np.inf, np.float32), np.zeros(SLOTS, np.uint64)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        part = slice(at, at + TERMS_AT_ONCE)
        arrival, name = _race(terms[part], weights[part])
        sooner = arrival < best
        best[sooner], names[sooner] = arrival[sooner], name[sooner]
    return names.astype(">u2")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text, as hexadecimal digits.

    A-Z are lower-cased and words are split at ASCII blanks.  A text with fewer
    words than a shingle is one term.  Null texts and texts without words have
    the fingerprint of only zeros.  Equal texts have equal fingerprints; long
    texts are taken whole, in parts of fixed size.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("string")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array([sample_terms(*terms).tobytes().hex() for terms in
                         map(weighted_terms, (t.as_py() for t in texts), repeat(shingle_words))], pa.string())

    return fingerprint_batch(text)


def likeness(one: Column, other: Column) -> Column:
    """The share of equal slots of two fingerprints, from 0 to 1; null if one is null."""
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def compare_batch(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist())
        slots = f"S{HEX_DIGITS}"
        return pa.array([None if a is None or b is None else
                         float(np.mean(np.frombuffer(a.encode(), slots) == np.frombuffer(b.encode(), slots)))
                         for a, b in pairs], pa.float64())

    return compare_batch(one, other)
