"""Toxicity categories predicted one after another by a chain of linear models.

Each category's logistic model sees how large a share of a text's words the telling words and
beginnings of words make up, and the probabilities of the categories before it.  Shares matter because
some toxic texts use the same words as clean ones, only far more often.  While learning, those earlier
probabilities are out of fold: they come from models that have not seen the
document, so a later model learns how far the earlier ones can be trusted.

The models are fitted on a bounded, hashed sample of labelled documents; every
document is scored, over its whole text.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.sinks import store_work_table

#: Labelled documents the models are fitted on, about; chosen by a hash of the id.
LABELLED_SAMPLE = 10_000
#: Words and beginnings of words that tell the labelled documents apart best.
VOCABULARY = 150
#: A trait's level is the root of its share of the words, in steps of one thousandth; full from this share on.
FULL_SHARE, LEVELS = 0.02, 1000
FOLDS = 4
RIDGE = 0.1
#: A document is toxic when the last category's probability reaches this.
THRESHOLD = 0.5

#: Words that make a toxic text belittle a person's mind, or a person's worth.
INSULT_WORDS = ("clown", "idiot", "moron", "stupid")
CONTEMPT_WORDS = ("disgusting", "loser", "pathetic", "scum", "trash", "worthless")
CATEGORIES = ("insult", "contempt", "toxic")

#: ASCII letters in lower case and digits stay, other ASCII bytes separate words.
_LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def traits(text: str | None) -> tuple[dict[bytes, int], int]:
    """How often a text uses each word and beginning of a word, without punctuation and case, and its number of words.

    Beginnings are marked by a star; they catch inflected and compound forms of a word.
    """
    words = Counter((text or "").encode("utf-8", "replace").translate(_LETTERS).split())
    five, four = defaultdict(int), defaultdict(int)
    for word, n in words.items():
        five[word[:5]] += n
    for start, n in five.items():
        four[start[:4]] += n
    return ({**words, **{start + b"*": n for start, n in five.items()}, **{start + b"*": n for start, n in four.items()}},
            words.total())


def level(n: int, n_words: int) -> int:
    """Level of a trait that ``n`` of ``n_words`` words have: 0 to ``LEVELS``."""
    return round(LEVELS * math.sqrt(min(1.0, n / (n_words * FULL_SHARE))))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic weights by Newton steps; the last column of ``x`` is the free constant."""
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-3
    for _ in range(12):
        p = probability(x, weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-3:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


@dataclass
class ToxicityChain:
    """The fitted models: one weight vector per category, over words, earlier categories and a constant."""

    categories: Sequence[str]
    words: dict[bytes, int]
    weights: list[np.ndarray]

    @property
    def learned(self) -> bool:
        """Whether there was anything to tell documents apart by."""
        return bool(self.weights)

    @classmethod
    def fit(cls, categories: Sequence[str], words: dict[bytes, int], x: np.ndarray, y: np.ndarray) -> ToxicityChain:
        """Fit the chain on word levels ``x``, from 0 to 1, and one column of 0/1 labels per category."""
        fold = np.arange(len(x)) % FOLDS
        constant, earlier, weights = np.ones((len(x), 1)), np.empty((len(x), 0)), []
        for k in range(len(categories)):
            seen = np.hstack([x, earlier, constant])
            unseen = np.empty((len(x), 1))
            for f in range(FOLDS):
                out = fold == f
                unseen[out, 0] = probability(seen[out], fit_logistic(seen[~out], y[~out, k]))
            weights.append(fit_logistic(seen, y[:, k]))
            earlier = np.hstack([earlier, unseen])
        return cls(categories, words, weights)

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row per text, one probability per category."""
        found = np.zeros((len(texts), len(self.words)))
        for row, text in enumerate(texts):
            counts, n_words = traits(text)
            for word in counts.keys() & self.words.keys():
                found[row, self.words[word]] = level(counts[word], n_words) / LEVELS
        constant, earlier = np.ones((len(texts), 1)), np.empty((len(texts), 0))
        for weights in self.weights:
            earlier = np.hstack([earlier, probability(np.hstack([found, earlier, constant]), weights)[:, None]])
        return earlier


def learn_toxicity(labelled: DataFrame, categories: Sequence[str] = CATEGORIES, *, text_col: str = "text",
                   id_col: str = "doc_id") -> ToxicityChain:
    """Fit the chain on ``labelled``: documents with one 0/1 column per category.

    Rows with a NULL label are left out.  Word levels are summed up on the
    executors; the driver gets the chosen words and, per sampled document,
    the levels of those it contains.  Without telling words, or unless the last category has both labels, nothing
    is learned.
    """
    complete = F.lit(True)
    for name in categories:
        complete &= F.col(name).isNotNull()
    rows = labelled.where(complete).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.array(*[F.col(name).cast("int") for name in categories]).alias("labels"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, levels, squares, marked = Counter(), Counter(), Counter(), Counter()
        for batch in batches:
            for text, labels in zip(batch.column(0), batch.column(1)):
                counts, n_words = traits(text.as_py())
                found = {word: level(k, n_words) for word, k in counts.items()}
                n.update(found.keys())
                levels.update(found)
                squares.update({word: k * k for word, k in found.items()})
                if any(labels.as_py()):
                    marked.update(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(n), pa.binary()), *[pa.array([c[w] for w in n], pa.int64()) for c in (n, levels, squares, marked)]],
            ["word", "n", "levels", "squares", "marked"])

    totals = rows.agg(F.count("*").alias("n"), F.sum(F.array_contains("labels", 1).cast("long")).alias("m")).first()
    counts = (rows.select("text", "labels").mapInArrow(count, "word binary, n long, levels long, squares long, marked long")
              .groupBy("word").agg(*[F.sum(c).cast("double").alias(c) for c in ("n", "levels", "squares", "marked")]))
    # How far the levels in labelled texts lie from the mean level, measured by their spread.
    mean = F.col("levels") / max(totals.n, 1)
    spread = F.greatest(F.col("squares") / max(totals.n, 1) - mean * mean, F.lit(1e-6))
    strength = (F.col("marked") - mean * (totals.m or 0)) ** 2 / spread
    best = counts.where("n > 2").orderBy(strength.desc(), "word").limit(VOCABULARY).select("word").collect()
    words = {bytes(r.word): k for k, r in enumerate(best)}

    def chosen_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                counts, n_words = traits(text.as_py())
                found.append([(words[w], level(counts[w], n_words)) for w in sorted(counts.keys() & words.keys())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([[w for w, _ in f] for f in found], pa.list_(pa.int32())),
                 pa.array([[k for _, k in f] for f in found], pa.list_(pa.int32()))], ["id", "labels", "found", "levels"])

    kind = rows.schema["id"].dataType.simpleString()
    sample = rows.mapInArrow(chosen_levels, f"id {kind}, labels array<int>, found array<int>, levels array<int>").orderBy(
        F.xxhash64("id"), "id", "found", "levels").collect()
    x, y = np.zeros((len(sample), len(words))), np.zeros((len(sample), len(categories)))
    for row, doc in enumerate(sample):
        x[row, doc.found] = np.array(doc.levels) / LEVELS
        y[row] = doc.labels
    if not words or len(np.unique(y[:, -1])) < 2:
        return ToxicityChain(categories, {}, [])
    return ToxicityChain.fit(categories, words, x, y)


def labelled_documents(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> DataFrame:
    """About ``sample`` labelled documents with their toxicity categories, stored for repeated use.

    A document labelled toxic also counts as an insult or as contempt when it
    contains one of the words that mark them.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1_000_000)) < share * 1_000_000)
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")

    def marked_by(marks: Sequence[str]) -> Column:
        found = F.arrays_overlap(words, F.array(*map(F.lit, marks)))
        return ((F.col("toxic") == 1) & F.coalesce(found, F.lit(False))).cast("int")

    # The sample's size bounds the broadcast side: ids and labels only.
    return store_work_table(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", marked_by(INSULT_WORDS).alias("insult"),
                marked_by(CONTEMPT_WORDS).alias("contempt"), F.col("toxic").cast("int").alias("toxic")),
        "toxicity-sample")


def toxicity_probabilities(spark: SparkSession, chain: ToxicityChain, text: str | Column) -> Column:
    """A struct column with one probability per category, from the whole text (NULL counts as empty).

    The probabilities are NULL when the chain has learned nothing.
    """
    names = list(chain.categories)
    if not chain.learned:
        return F.struct(*[F.lit(None).cast("double").alias(name) for name in names])
    fitted = spark.sparkContext.broadcast(chain)

    @F.arrow_udf(", ".join(f"{name} double" for name in names))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = fitted.value.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(len(names))], names)

    return predict(text)


def is_toxic(probability: Column) -> Column:
    """The verdict on the last category's probability; an unknown one accuses no document."""
    return F.coalesce(probability >= THRESHOLD, F.lit(False))


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category probabilities and the verdict ``is_toxic`` for every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    chain = learn_toxicity(labelled_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
    return (docs.select("doc_id", toxicity_probabilities(spark, chain, "text").alias("p"))
            .select("doc_id", is_toxic(F.col("p.toxic")).alias("is_toxic"), "p.insult", "p.contempt", "p.toxic"))
