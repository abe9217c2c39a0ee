"""Aligning the tokens of two tokenizers over a corpus, with an index of linked token pairs.

The tokens of both tokenizers cover the same bytes.  Tokens that overlap are linked,
and places where tokens of both end cut a text into groups.  How often a pair of token
ids is linked in the whole corpus tells which links are regular.  To count it, and to
bring the counts back to the documents, every pair has an inverted list: a compressed
bitmap of the documents that hold the pair, and further bitmaps (planes) for the binary
digits of how many links more than one each has.  Bit counts give the pair's documents
and links; the lists then carry the pair's count to their documents.

Bitmaps cover blocks of documents and are sorted 16-bit positions or, where that is
shorter, plain bit sets.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import ship_package
from foldwise.sources.sinks import write_table

BLOCK_DOCS = 1 << 15
BITSET_BYTES = BLOCK_DOCS // 8
BLOCK_LINKS = 1 << 21  # a block ends with the document that reaches this
CACHED_UNIT_CHARS = 64
KEPT_CHARS = 1 << 23  # units kept between blocks, in characters
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
MARKS = ".,;:!?"
# Texts are cut where tokens of neither kind reach across: before a space or line feed that ends a word or
# mark, between a word and a mark, and after a lone line feed before a word.
UNIT = re.compile(rf" ?[{LETTERS}]+(?=[{MARKS} \n]|$)|[{MARKS}](?=[ \n])|\n(?=[{LETTERS}])|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
CROSSING = re.compile(rf"\S[ \n]|\n\S|[{LETTERS}][{MARKS}]")


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE vocabulary (``tokenizers`` JSON) and a SentencePiece model, as read from their files."""

    byte_level: str
    pieces: bytes

    @staticmethod
    def read(byte_level_path: str, piece_path: str) -> TokenizerPair:
        return TokenizerPair(Path(byte_level_path).read_text(encoding="utf-8"), Path(piece_path).read_bytes())


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as they are and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Aligner(dict):
    """Numbers units of text in the order met, and keeps how the tokens of each are linked."""

    def __init__(self, models: TokenizerPair):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer

        super().__init__()
        self.byte_level = Tokenizer.from_str(models.byte_level)
        self.byte_level.encode_special_tokens = True  # their strings in a text are ordinary text
        proto = sentencepiece_model_pb2.ModelProto.FromString(models.pieces)
        proto.normalizer_spec.add_dummy_prefix = False  # only the first unit starts with the added space
        self.pieces = SentencePieceProcessor(model_proto=proto.SerializeToString())
        letters = _byte_of_letter()
        rules = json.loads(models.byte_level)
        special = {t["id"] for t in rules["added_tokens"]}
        self.a_bytes = {i: b"" if i in special else bytes(map(letters.__getitem__, t)) for t, i in self.byte_level.get_vocab().items()}
        size = range(self.pieces.get_piece_size())
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in zip(size, map(self.pieces.id_to_piece, size))]
        # Byte-level splitting keeps words, marks and blanks apart by itself; the piece model must not join them.
        by_rule = rules["normalizer"] is None and rules["pre_tokenizer"]["type"] == "ByteLevel" and rules["pre_tokenizer"].get("use_regex", True)
        apart = by_rule and not any(CROSSING.search(t.decode(errors="replace")) for t in self.b_bytes)
        self.unit = UNIT if apart else re.compile(".+", re.S)
        self.restart()

    def restart(self) -> None:
        """Forget all units."""
        self.clear()
        self.chars = 0
        self.counts: list[tuple[int, int, int, int]] = []  # tokens of both, groups and links of each unit
        self.groups: list[str | None] = []
        self.pairs: dict[tuple[int, int], int] = {}
        self.links: list[int] = []  # pair numbers, unit by unit

    def units_of(self, text: str | None) -> np.ndarray:
        """The unit numbers of a text; none if one of the tokenizers does not give the text back."""
        met = list(map(self.__getitem__, self.unit.findall(" " + text))) if text else []
        whole = all(self.groups[u] is not None for u in met)
        return np.array(met if whole else [], np.int64)

    def __missing__(self, unit: str) -> int:
        number = len(self.counts)
        a = self.byte_level.encode(unit, add_special_tokens=False).ids
        b = self.pieces.encode(unit)
        raw = unit.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != raw or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            self.counts.append((0, 0, 0, 0))
            self.groups.append(None)
        else:
            self.add(a, b)
        self.chars += len(unit)
        if len(unit) <= CACHED_UNIT_CHARS:
            self[unit] = number
        return number

    def add(self, a: list[int], b: list[int]) -> None:
        i = j = first_a = first_b = n_links = 0
        end_a, end_b = len(self.a_bytes[a[0]]), len(self.b_bytes[b[0]])
        groups = []
        while True:
            self.links.append(self.pairs.setdefault((a[i], b[j]), len(self.pairs)))
            n_links += 1
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
                first_a, first_b = i, j
                if i == len(a):
                    break
            end_a += len(self.a_bytes[a[i]]) if step_a else 0
            end_b += len(self.b_bytes[b[j]]) if step_b else 0
        self.counts.append((len(a), len(b), len(groups), n_links))
        self.groups.append(";".join(groups))


@lru_cache(maxsize=1)
def _aligner(models: TokenizerPair) -> Aligner:
    return Aligner(models)


def _bitmaps(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """One bitmap per pair over the places where it stands; both inputs are sorted by pair, then place."""
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.empty(0, int)
    sizes = np.diff(np.append(starts, len(pairs)))
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(np.append(2 * starts, 2 * len(pairs)).astype(np.int32)), pa.py_buffer(places.astype("<u2"))])
    if (2 * sizes >= BITSET_BYTES).any():
        listed = packed.to_pylist()
        for k in np.flatnonzero(2 * sizes >= BITSET_BYTES):
            held = np.zeros(BLOCK_DOCS, np.uint8)
            held[places[starts[k]:starts[k] + sizes[k]]] = 1
            listed[k] = np.packbits(held).tobytes()
        packed = pa.array(listed, pa.binary())
    return pairs[starts], packed


def _places(bitmap: bytes) -> np.ndarray:
    return np.frombuffer(bitmap, "<u2") if len(bitmap) < BITSET_BYTES else np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _index_block(aligner: Aligner, number: int, keys: list, units: list[np.ndarray], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of one block: first its documents, then the bitmaps of its pairs."""
    def batch(n: int, **columns) -> pa.RecordBatch:
        columns["block"] = pa.array(np.full(n, number), pa.int64())
        return pa.RecordBatch.from_arrays([
            columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    counts = np.array(aligner.counts, np.int64).reshape(-1, 4)
    lengths = np.fromiter(map(len, units), np.int64, len(units))
    flat = np.concatenate([np.empty(0, np.int64), *units])
    place = np.repeat(np.arange(len(units)), lengths)
    sums = np.zeros((len(units), 4), np.int64)
    np.add.at(sums, place, counts[flat])
    texts = [";".join(map(aligner.groups.__getitem__, u.tolist())) for u in units]
    yield batch(len(keys), place=pa.array(np.arange(len(keys))), key=pa.array(keys, schema.field("key").type),
                **{c: pa.array(sums[:, k]) for k, c in enumerate(["n_a", "n_b", "n_groups", "n_links"])},
                groups_sha256=pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]))

    ends = np.cumsum(counts[:, 3])
    n = counts[flat, 3]
    steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    pairs = np.array(aligner.links, np.int64)[np.repeat(ends[flat] - n, n) + steps]
    held, times = np.unique(pairs * BLOCK_DOCS + np.repeat(place, n), return_counts=True)
    pairs, places = held // BLOCK_DOCS, held % BLOCK_DOCS
    ids = np.array(list(aligner.pairs), np.int64).reshape(-1, 2)
    more = times - 1
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        chosen = np.full(len(more), True) if plane == 0 else more >> (plane - 1) & 1 == 1
        which, bitmaps = _bitmaps(pairs[chosen], places[chosen])
        yield batch(len(which), a=pa.array(ids[which, 0]), b=pa.array(ids[which, 1]), bitmap=bitmaps,
                    plane=pa.array(np.full(len(which), plane)), weight=pa.array(np.full(len(which), 1 << max(plane - 1, 0))))


def index_links(docs: DataFrame, models: TokenizerPair, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode all texts and write the index: rows for documents (``a`` is null) and for bitmaps.

    A document has its ``block`` and ``place``, the token, group and link counts, and
    the digest of its groups.  A bitmap belongs to a pair ``a``, ``b`` and a plane: plane 0
    marks the documents, a higher one those whose further links have its ``weight`` in binary.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)
    kind = docs.schema[key].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared.value)
        schema = pa.schema([
            ("block", pa.int64()), ("place", pa.int32()), ("key", key_type), ("n_a", pa.int64()), ("n_b", pa.int64()),
            ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()),
            ("plane", pa.int32()), ("weight", pa.int64()), ("bitmap", pa.binary())])
        number = TaskContext.get().partitionId() << 32
        keys: list = []
        units: list[np.ndarray] = []
        n_links = 0
        for rows in batches:
            for k, t in zip(rows["key"].to_pylist(), rows["text"]):
                met = aligner.units_of(t.as_py())
                keys.append(k)
                units.append(met)
                n_links += sum(aligner.counts[u][3] for u in met.tolist())
                if n_links >= BLOCK_LINKS or len(keys) == BLOCK_DOCS:
                    yield from _index_block(aligner, number, keys, units, schema)
                    keys, units, n_links, number = [], [], 0, number + 1
                    if aligner.chars > KEPT_CHARS:
                        aligner.restart()
        if keys:
            yield from _index_block(aligner, number, keys, units, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(docs.schema[key].dataType)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        index, f"block long, place int, key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "a int, b int, plane int, weight long, bitmap binary")
    return write_table(rows, "token-links")[1]


def count_pairs(index: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n_docs`` and ``n_links`` of every linked pair of token ids."""
    held = F.when(F.length("bitmap") < BITSET_BYTES, F.length("bitmap") / 2).otherwise(F.bitmap_count("bitmap")).cast("long")
    return index.where("a is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, held)).alias("n_docs"), F.sum(held * F.col("weight")).alias("n_links"))


def _score_block(table: pa.Table) -> pa.Table:
    """Add up, per document of a block, what the bitmaps of its pairs bring."""
    scores = np.zeros((BLOCK_DOCS, 2), np.int64)
    for bitmap, weight, n, best in zip(table["bitmap"].to_pylist(), *(table[c].to_pylist() for c in ("weight", "n_links", "best"))):
        scores[_places(bitmap)] += (weight * best, weight * n)  # a place stands once in a bitmap
    met = np.flatnonzero(scores[:, 1])
    return pa.table({"block": pa.array(np.full(len(met), table["block"][0].as_py()), pa.int64()), "place": pa.array(met, pa.int32()),
                     "n_best": pa.array(scores[met, 0]), "count_sum": pa.array(scores[met, 1])})


def align_tokens(docs: DataFrame, models: TokenizerPair, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Align both tokenizations of every text: one row per row of ``docs``.

    Both tokenizers read the text after one space.  Returns ``key``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``groups_sha256``, and two scores of the document's links:
    ``n_best`` counts those whose pair is the most linked one of its ``b`` id in the corpus
    (all of them on ties), ``count_sum`` adds up how often each link's pair is linked.
    Null and empty texts, and texts that one of the tokenizers does not give back byte for
    byte, have no tokens: their numbers are 0 and the digest is empty.  Repeated rows and
    keys count like any other.
    """
    index = index_links(docs, models, text, key)
    _, counts = write_table(count_pairs(index), "pair-counts")
    # At most one row per id of the second vocabulary.
    most = F.broadcast(counts.groupBy("b").agg(F.max("n_links").alias("most")))
    rated = counts.join(most, "b").select("a", "b", "n_links", (F.col("n_links") == F.col("most")).cast("int").alias("best"))
    carried = index.where("a is not null").select("a", "b", "block", "weight", "bitmap").join(rated, ["a", "b"])
    scores = carried.select("block", "weight", "bitmap", "n_links", "best").groupBy("block").applyInArrow(
        _score_block, "block long, place int, n_best long, count_sum long")
    found = index.where("a is null").join(scores, ["block", "place"], "left")
    return found.select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
