"""Encoding texts to SentencePiece BPE ids and back, exactly, on Spark.

A BPE encoder merges adjacent pieces, best score first.  The same result can
be found left to right: a split of a text is the BPE split exactly when every
two adjacent pieces, merged again from their characters alone, come out as the
same two pieces.  So the encoder takes the longest piece at each position
(found by one Aho-Corasick pass), checks it against the piece before, falls
back to shorter ones, and steps back when none fits; a bit field remembers the
positions from which no split can be finished, so each is given up only once.

Texts are cut where no piece of the vocabulary can reach across (before a
word's blank, after its letters, around line feeds), and each worker keeps the ids of units it has
seen, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # piece types of the model format
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
CACHED_UNITS = 300_000
CACHED_UNIT_CHARS = 64


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a BPE model; ``digest`` identifies it."""

    digest: str
    pieces: tuple[str, ...] = field(compare=False, repr=False)
    scores: tuple[float, ...] = field(compare=False, repr=False)
    types: tuple[int, ...] = field(compare=False, repr=False)


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece BPE model that leaves texts unnormalised.

    Models of another kind, or with a normaliser, are refused: their ids would
    not be exact here.
    """
    from sentencepiece import sentencepiece_model_pb2

    raw = Path(path).read_bytes()
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(raw)
    rules, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not (
        rules.precompiled_charsmap or rules.remove_extra_whitespaces
        or proto.trainer_spec.treat_whitespace_as_suffix)
    if proto.trainer_spec.model_type != 2 or not plain or kinds != {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError(f"{path}: only BPE models with byte fallback and no normaliser are supported")
    return PieceModel(hashlib.sha256(raw).hexdigest(), tuple(p.piece for p in proto.pieces),
                      tuple(p.score for p in proto.pieces), tuple(p.type for p in proto.pieces))


class Encoder(dict):
    """Maps units of text to their ids, as little-endian 32-bit integers.

    It keeps up to ``2 * CACHED_UNITS`` units: when one generation is full, the
    one before it is let go.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.ids = {p: i for i, (p, t) in enumerate(zip(model.pieces, model.types)) if t == NORMAL}
        self.scores = model.scores
        self.bytes = {int(p[3:5], 16): i for i, (p, t) in enumerate(zip(model.pieces, model.types)) if t == BYTE}
        self.fits: dict[tuple[str, str], bool] = {}
        # Read backwards, the matches that end at a character are those that start there.
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            self.matcher.add_word(piece[::-1], piece)
        self.matcher.make_automaton()
        prefixes = ((p, next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in self.ids), None)) for p in self.ids)
        self.shorter = {p: prefix for p, prefix in prefixes if prefix}
        crossed = f"[^{BLANK}]{BLANK}|.\n|\n.|[{LETTERS}][^{LETTERS}]"
        if any(re.search(crossed, p, re.S) for p in self.ids):
            self.units = re.compile(".+", re.S)
        else:
            other = f"[^{LETTERS} \n]"
            self.units = re.compile(f" *{other}*[{LETTERS}]+| *{other}+| +|\n")

    def merge(self, text: str) -> list[str]:
        """Merge characters pairwise, best score first and leftmost among equals."""
        parts, known, scores = list(text), self.ids.get, self.scores
        while True:
            best, at = -math.inf, -1
            for k in range(len(parts) - 1):
                if (i := known(parts[k] + parts[k + 1])) is not None and scores[i] > best:
                    best, at = scores[i], k
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two adjacent pieces stay as they are when merged anew."""
        if len(self.fits) >= CACHED_UNITS:
            self.fits.clear()
        fit = self.fits[left, right] = self.merge(left + right) == [left, right][not left:]
        return fit

    def split(self, text: str) -> list[str]:
        """The BPE pieces of a unit; characters outside the vocabulary stand alone."""
        n, fits, shorter = len(text), self.fits, self.shorter
        # Matches come longest first; the first of each position must win.
        longest = dict(reversed(list(self.matcher.iter(text[::-1]))))
        failed = bytearray(n // 8 + 1)  # one bit for each position from which no split goes on
        pieces, last, at = [], "", 0
        piece = longest.get(n - 1, text[:1])
        while at < n:
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (
                        known if (known := fits.get((last, piece))) is not None else self.compatible(last, piece)):
                    break
                piece = shorter.get(piece)
            if piece is not None:
                pieces.append(piece)
                at, last = end, piece
                piece = longest.get(n - 1 - at, text[at:at + 1])
            elif pieces:
                failed[at >> 3] |= 1 << (at & 7)
                piece = shorter.get(pieces.pop())
                at -= len(last)
                last = pieces[-1] if pieces else ""
            else:
                raise ValueError(f"no split of {text!r}")
        return pieces

    def __missing__(self, unit: str) -> bytes:
        if (coded := self.older.get(unit)) is None:
            ids: list[int] = []
            for piece in self.split(unit.replace(" ", BLANK)):
                known = self.ids.get(piece)
                ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
            coded = array("i", ids).tobytes()
        if len(unit) <= CACHED_UNIT_CHARS:
            if len(self) >= CACHED_UNITS:
                self.older = dict(self)
                self.clear()
            self[unit] = coded
        return coded

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        # The model starts every text with a blank, and knows no other blank than the space.
        return b"".join(map(self.__getitem__, self.units.findall(" " + text.replace(BLANK, " "))))


@lru_cache(maxsize=2)
def _encoder(model: PieceModel) -> Encoder:
    return Encoder(model)


@lru_cache(maxsize=2)
def _surfaces(model: PieceModel) -> list[bytes]:
    """What each id stands for in a text: control ids stand for nothing."""
    made = {NORMAL: lambda p: p.replace(BLANK, " ").encode(), BYTE: lambda p: bytes([int(p[3:5], 16)]),
            UNKNOWN: lambda p: " ⁇ ".encode(), CONTROL: lambda p: b""}
    return [made[t](p) for p, t in zip(model.pieces, model.types)]


def _ids_of(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    encoder = _encoder(model)
    coded = [encoder.encode(t) for t in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, coded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))


def _texts_of(lists: pa.Array, model: PieceModel) -> pa.Array:
    surfaces = _surfaces(model)
    texts = [b"".join(map(surfaces.__getitem__, x.values.to_numpy(False).tolist() if x.is_valid else ())) for x in lists]
    return pa.array([t.removeprefix(b" ").decode(errors="replace") for t in texts], pa.string())


def encode(text: Column, model: PieceModel) -> Column:
    """Ids of each text (``array<int>``), without begin and end ids.

    Null and empty texts have no ids.  Long texts are encoded whole; a unit
    without blanks costs time in proportion to its length.
    """

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return _ids_of(texts, model)

    return encode_batch(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text that ids stand for; null and empty lists give the empty text."""

    @F.arrow_udf("string")
    def decode_batch(lists: pa.Array) -> pa.Array:
        return _texts_of(lists, model)

    return decode_batch(ids)


def encode_and_decode(text: Column, model: PieceModel) -> Column:
    """``ids`` and ``decoded``, what the ids stand for, of each text; as ``encode`` and ``decode`` in one step."""

    @F.arrow_udf("ids array<int>, decoded string")
    def code_batch(texts: pa.Array) -> pa.Array:
        ids = _ids_of(texts, model)
        return pa.StructArray.from_arrays([ids, _texts_of(ids, model)], ["ids", "decoded"])

    return code_batch(text)
