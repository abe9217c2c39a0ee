"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts holds how often each byte followed
each context.  A text's code length in a language is the bits that an arithmetic
coder with these frozen counts would need: a byte known in the longest context
costs by its count, and one that is not costs an escape to the next shorter
context.  The shortest code names the language.  Only letters are coded, in lower
case, so that capitals and symbols don't speak for any language.  Contexts reach
back to the start of a word, so a worker can keep the code lengths of words it has
seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.text import words_of

ORDER = 4  # longest context, in bytes
SAMPLE_DOCS = 150  # labelled documents that each language is learned from, at most
CACHED_WORDS = 400_000
UNDETERMINED = "und"

letters_of = re.compile(r"[^\W\d_]+").findall


class ContextTrees:
    """Byte contexts of several languages, and the code lengths they give."""

    def __init__(self, word_counts: dict[str, dict[str, int]], order: int = ORDER):
        self.order, self.languages = order, sorted(word_counts)
        self.trees: list[dict[bytes, Counter]] = []
        for language in self.languages:
            tree: dict[bytes, Counter] = defaultdict(Counter)
            folded: Counter = Counter()
            for text, n in word_counts[language].items():
                for word in letters_of(text.lower()):
                    folded[word] += n
            for word, n in folded.items():
                coded = b" " + word.encode()
                for at in range(1, len(coded)):
                    for start in range(max(0, at - order), at + 1):
                        tree[coded[start:at]][coded[at]] += n
            self.trees.append(dict(tree))
        self.byte_bits: dict[bytes, tuple[float, ...]] = {}
        self.rows: dict[str, int] = {}
        self.word_bits = np.zeros((1024, len(self.languages)))

    def bits(self, tree: dict[bytes, Counter], context: bytes, byte: int) -> float:
        """Code length of a byte after a context, escaping to shorter contexts."""
        spent = 0.0
        for start in range(len(context) + 1):
            if (seen := tree.get(context[start:])) is None:
                continue
            total = seen.total() + len(seen)  # each kind of byte adds one to the escape's count
            if byte in seen:
                return spent + math.log2(total / seen[byte])
            spent += math.log2(total / len(seen))
        return spent + 8.0

    def row_of(self, word: str) -> int:
        """The row of ``word_bits`` with a word's code length in every language."""
        if (row := self.rows.get(word)) is None:
            coded, known = b" " + word.encode(), []
            for at in range(1, len(coded)):
                gram = coded[max(0, at - self.order):at + 1]
                if (bits := self.byte_bits.get(gram)) is None:
                    bits = self.byte_bits[gram] = tuple(self.bits(t, gram[:-1], gram[-1]) for t in self.trees)
                known.append(bits)
            row = self.rows[word] = len(self.rows)
            if row == len(self.word_bits):
                self.word_bits = np.concatenate([self.word_bits, np.zeros_like(self.word_bits)])
            self.word_bits[row] = [math.fsum(x) for x in zip(*known)]
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its share of the probability of all."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(self.rows) > CACHED_WORDS:
            self.rows.clear()
            self.byte_bits.clear()
        known = self.rows.get
        rows = [row if (row := known(word)) is not None else self.row_of(word) for word in letters_of(text.lower())]
        lengths = self.word_bits[rows].sum(axis=0)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                    sample_docs: int = SAMPLE_DOCS) -> ContextTrees:
    """Count contexts over a sample of ``sample_docs`` whole documents per language.

    The sample is drawn by a hash of the id.  Rows without a text or language
    are passed over.  One row per language, and the sample's distinct words,
    come to the driver.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not sizes:
        return ContextTrees({})
    draw = F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / (1 << 30)
    rates = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, 1.5 * sample_docs / n)])
    sample = (
        labelled.where(draw < rates[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
        .where(F.col("place") <= sample_docs))
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for name, word, n in sample.select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang", "word").count().collect():
        counts[name][word] = n
    return ContextTrees(counts)


def identify(text: Column, trees: Broadcast) -> Column:
    """``language`` and ``certainty`` (0 to 1) of each text, from broadcast trees.

    A text that is null or has no letter is ``und`` with certainty 0.
    """

    @F.arrow_udf("language string, certainty double")
    def identify_batch(texts: pa.Array) -> pa.Array:
        found = [trees.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["language", "certainty"])

    return identify_batch(text)
