"""Language identification by prediction by partial matching.

For every language a byte context tree counts which byte follows which
context of up to ``ORDER`` bytes.  A text's code length under a tree is exact:
each byte is coded in the longest known context, and every shorter step costs an
escape, whose probability follows from how many different bytes the context has
shown.  The language that codes the whole text in the fewest bits is predicted.

The trees are frozen once learned, so the cost of a byte depends only on the
bytes before it, and workers remember it per context.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest context in bytes.
ORDER = 4
#: Documents a language's tree is learned from, at most; chosen by a hash of the id.
SAMPLE_PER_LANGUAGE = 1000
UNDETERMINED = "und"
#: Contexts whose costs a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Bytes of a text that are coded at once.
STRETCH = 1 << 18
#: Size of the table in which contexts are looked up first, as a power of two.
SLOT_BITS = 20
_SPREAD, _FREE = np.uint64(0x9E3779B97F4A7C15), np.uint64(2**64 - 1)


def _padded(text: str) -> bytes:
    """The text's UTF-8 bytes, A-Z in lower case, after a first context of blanks."""
    return b" " * ORDER + text.encode("utf-8", "replace").lower()


def _grams(data: bytes) -> list[bytes]:
    """Every byte after the first ``ORDER``, with the ``ORDER`` bytes before it."""
    return [data[i:i + ORDER + 1] for i in range(len(data) - ORDER)]


@dataclass
class ContextTrees:
    """Frozen byte counts of each language, and the code lengths (in nats) that follow from them."""

    languages: list[str]
    #: Per language: context bytes followed by the coded byte, to its count.
    seen: list[dict[bytes, int]]
    #: Per language: context bytes to (all bytes seen after it, different ones).
    contexts: list[dict[bytes, tuple[int, int]]]
    #: Contexts with the coded byte, as integers, to their row in ``costs``.
    index: dict[int, int] = field(default_factory=dict, repr=False)
    #: Code lengths of the remembered byte strings, one row of all languages each.
    costs: array = field(default_factory=lambda: array("d"), repr=False)
    slot_keys: np.ndarray = field(default_factory=lambda: np.full(1 << SLOT_BITS, _FREE), repr=False)
    slot_rows: np.ndarray = field(default_factory=lambda: np.zeros(1 << SLOT_BITS, np.int32), repr=False)

    def __reduce__(self):
        return ContextTrees, (self.languages, self.seen, self.contexts)  # each worker remembers its own costs

    @classmethod
    def learn(cls, counts: dict[str, dict[bytes, int]]) -> ContextTrees:
        """Trees from counts of byte strings of ``ORDER`` + 1 bytes per language."""
        languages, all_seen, all_contexts = sorted(counts), [], []
        for language in languages:
            seen: dict[bytes, int] = defaultdict(int)
            for gram, n in counts[language].items():
                for start in range(ORDER + 1):
                    seen[gram[start:]] += n
            totals: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
            for gram, n in seen.items():
                total = totals[gram[:-1]]
                total[0] += n
                total[1] += 1
            all_seen.append(dict(seen))
            all_contexts.append({k: (a, b) for k, (a, b) in totals.items()})
        return cls(languages, all_seen, all_contexts)

    def cost(self, gram: bytes, language: int) -> float:
        """Code length of the last byte of ``gram`` after the bytes before it."""
        seen, contexts, nats = self.seen[language], self.contexts[language], 0.0
        for start in range(len(gram)):
            known = contexts.get(gram[start:-1])
            if known:
                total, different = known
                n = seen.get(gram[start:])
                if n:
                    return nats - math.log(n / (total + different))
                nats -= math.log(different / (total + different))
        return nats + math.log(256)

    def row_of(self, key: int) -> int:
        """The row of a context and byte in ``costs``, worked out when it is first asked for."""
        row = self.index.get(key)
        if row is None:
            row = self.index[key] = len(self.index)
            gram = key.to_bytes(ORDER + 1, "big")
            self.costs.extend([self.cost(gram, k) for k in range(len(self.languages))])
        return row

    def code_lengths(self, text: str) -> np.ndarray:
        """Code length of the whole text under each language."""
        lengths, data = np.zeros(len(self.languages)), np.frombuffer(_padded(text), np.uint8)
        for at in range(0, len(data) - ORDER, STRETCH):
            if len(self.index) > REMEMBERED:
                self.index, self.costs = {}, array("d")
                self.slot_keys.fill(_FREE)
            part = data[at:at + STRETCH + ORDER].astype(np.uint64)
            keys = np.zeros(len(part) - ORDER, np.uint64)
            for k in range(ORDER + 1):
                keys = keys << np.uint64(8) | part[k:len(keys) + k]
            # Most contexts are found in their slot; a slot holds the one asked for last.
            slots = keys * _SPREAD >> np.uint64(64 - SLOT_BITS)
            rows = self.slot_rows[slots]
            missed = np.flatnonzero(self.slot_keys[slots] != keys)
            if len(missed):
                different, place = np.unique(keys[missed], return_inverse=True)
                rows[missed] = np.array([self.row_of(key) for key in different.tolist()])[place]
                self.slot_keys[slots[missed]], self.slot_rows[slots[missed]] = keys[missed], rows[missed]
            lengths += np.frombuffer(self.costs).reshape(-1, len(self.languages))[rows].sum(axis=0)
        return lengths

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that codes the text shortest, with its share of the probability."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp(lengths[best] - lengths).sum())


def learn_languages(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    sample: int = SAMPLE_PER_LANGUAGE) -> ContextTrees:
    """Context trees of every language in ``docs``, from about ``sample`` documents each.

    Rows with a NULL text or language teach nothing.  The byte strings are
    counted on the executors; only their counts reach the driver, and ``sample``
    bounds them.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    shares = {r.lang: min(1.0, sample / r.n) for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return ContextTrees([], [], [])
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    chosen = known.where(F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                counts[lang.as_py()].update(_grams(_padded(text.as_py())))
        for lang, grams in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(list(grams), pa.binary()), pa.array(list(grams.values()))],
                ["lang", "gram", "n"])

    counted: dict[str, dict[bytes, int]] = defaultdict(dict)
    rows = (chosen.select("text", "lang").mapInArrow(count, "lang string, gram binary, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    for lang, gram, n in zip(*(rows[c].to_pylist() for c in ("lang", "gram", "n"))):
        counted[lang][gram] = n
    return ContextTrees.learn(counted)


def predicted_language(spark: SparkSession, trees: ContextTrees, text: str | Column) -> Column:
    """A struct column (``lang``, ``score``) predicted from the whole text.

    ``lang`` is ``und`` with score 0 for a text that is NULL or has no letter.
    ``score`` is the language's share of the probability, 0 to 1; equal code
    lengths give the language first in alphabetical order.
    """
    frozen = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = frozen.value
        for texts in batches:
            found = [trees.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(text)


def run_language_identification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a hash of the id, is never learned from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    trees = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted_language(spark, trees, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
