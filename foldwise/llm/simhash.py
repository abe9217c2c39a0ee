"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most four bits, cut into three segments,
have a segment that differs in at most one bit.  So every fingerprint is
indexed under its segments and under each segment with one bit left out.  Any
linked pair meets under one of these keys, an equality join finds it, and the
whole fingerprints are compared before a link counts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.sources.sinks import write_table

SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
MAX_BITS = 4
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    set_bits = bits.sum(axis=0, dtype=np.uint32) * 2 > len(bits)
    return int(np.packbits(set_bits).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII blanks.  A text shorter
    than a shingle is one shingle; one without words, or null, gives 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprint_batch(text)


def _mask(first: int, width: int) -> int:
    value = ((1 << width) - 1) << first
    return value - (1 << 64) if value >> 63 else value


def _variants(prints: DataFrame, left_out_bit: int) -> DataFrame:
    """Each fingerprint under its three segments, and under each segment with one bit left out.

    Only bits with the value ``left_out_bit`` are left out.  ``slot`` says which
    bit is missing, or from 64 on which whole segment it is.
    """
    value = F.col("print")
    whole = [F.struct(F.lit(64 + n).alias("slot"), value.bitwiseAND(F.lit(_mask(*segment))).alias("rest"))
             for n, segment in enumerate(SEGMENTS)]
    wildcard = [
        F.when(F.getbit(value, F.lit(bit)) == left_out_bit,
               F.struct(F.lit(bit).alias("slot"), value.bitwiseAND(F.lit(_mask(first, width) & ~_mask(bit, 1))).alias("rest")))
        for first, width in SEGMENTS for bit in range(first, first + width)]
    return prints.select("print", F.inline(F.array_compact(F.array(*whole, *wildcard))))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs of distinct fingerprints (column ``print``) that differ in at most four bits.

    A pair whose segments are equal meets under the whole segment; one whose
    segments differ in one bit meets where that bit is left out, 0 on one side
    and 1 on the other.  Each pair comes out once, as ``a < b``.
    """
    a = _variants(prints, 0).alias("a")
    b = _variants(prints, 1).alias("b")
    close = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= MAX_BITS
    # The variants outgrow the size that the planner sees, so they must not be broadcast.
    met = a.join(b.hint("merge"), (F.col("a.slot") == F.col("b.slot")) & (F.col("a.rest") == F.col("b.rest"))
                 & close & (F.col("a.print") != F.col("b.print")))
    return met.select(F.least("a.print", "b.print").alias("a"), F.greatest("a.print", "b.print").alias("b")).distinct()


def group_near_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most four bits;
    ``component_id`` is the smallest id that links lead to, itself included.
    Documents without words have fingerprint 0 and are linked like any other.
    Copies are joined through their common fingerprint, never pairwise.  Rows
    without an id get a fingerprint and the component of the others like them.
    """
    _, prints = write_table(
        docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), shingle_words).alias("print")), "fingerprints")
    _, firsts = write_table(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = connected_components(link_fingerprints(firsts.select("print")))
    # The graph's nodes are fingerprints; a component is then named by its smallest document.
    nodes = firsts.join(links, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("group"))
    names = nodes.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(nodes.join(names, "group").select("print", "component_id"), "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
