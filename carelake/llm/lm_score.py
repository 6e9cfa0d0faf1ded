"""Language-model scores by the likelihood of all subword segmentations.

A word is a lattice: every piece of an existing tokenizer vocabulary that
matches somewhere in it is an arc, and its probability is the sum over all
segmentations, added up by a forward recursion in log space.  The pieces are
weighted by how often the tokenizer uses them in the learned texts.  Words of
the learned texts enter the lattice as arcs of their own; the weight left for
spelling words out of pieces is the share of words seen once (Good-Turing).

A text's words are scored once for the whole corpus, not once per document.
Documents are gathered in blocks; a block stores its different words and, per
document, which of them it uses.  Only the words meet the corpus counts in a
shuffle, so a word as common as "the" costs one row per block.
"""

from __future__ import annotations

import math
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.text import words
from carelake.sources.sinks import store_work_table

VOCABULARY_FILE = "piece_bpe_32k.model"
#: Bytes of text in a block.
BLOCK_BYTES = 12 << 20
#: Added to every piece's count, so that no piece is impossible.
PIECE_PRIOR = 0.1
#: The end of a text counts as a word; no other word holds a white-space byte.
END = b"\n"
_NEVER = -math.inf


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a vocabulary file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _pieces(model: bytes) -> list[bytes | None]:
    """The bytes each piece id stands for; None for control pieces."""
    sp = _tokenizer(model)
    return [None if sp.is_control(i) or sp.is_unknown(i) else bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i)
            else sp.id_to_piece(i).replace("▁", " ").encode() for i in range(sp.get_piece_size())]


def piece_weights(model: bytes, counts: dict[int, int]) -> dict[bytes, float]:
    """Log probability of every piece of the vocabulary, from its counts by id."""
    weights: dict[bytes, float] = {}
    pieces = _pieces(model)
    total = sum(counts.values()) + PIECE_PRIOR * len(pieces)
    for k, piece in enumerate(pieces):
        if piece is not None:
            weights[piece] = weights.get(piece, 0.0) + (counts.get(k, 0) + PIECE_PRIOR) / total
    return {piece: math.log(weight) for piece, weight in weights.items()}


def log_likelihood(word: bytes, weights: dict[bytes, float], longest: int) -> float:
    """Log probability of a word, summed over all its segmentations into pieces."""
    text = b" " + word
    n = len(text)
    forward = [0.0] + [_NEVER] * n
    for i in range(n):
        here = forward[i]
        if here == _NEVER:
            continue
        for j in range(i + 1, min(n, i + longest) + 1):
            weight = weights.get(text[i:j])
            if weight is not None:
                path, known = here + weight, forward[j]
                if known == _NEVER:
                    forward[j] = path
                elif path > known:
                    forward[j] = path + math.log1p(math.exp(known - path))
                else:
                    forward[j] = known + math.log1p(math.exp(path - known))
    return forward[n]


def word_blocks(docs: DataFrame, id_col: str, text_col: str, learn: Column) -> DataFrame:
    """Blocks of documents: their different words with training counts, and each document's words by position.

    ``ids`` and ``learned`` have one entry per document.  ``uses`` packs, as
    compressed 32-bit integers, the positions of all their words in ``words``, the end of
    text included; ``sizes`` says how many of them belong to each document.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            columns = [pa.array([next(numbers)]), *(pa.array([x]) for x in (ids, learned, sizes)),
                       pa.array([zlib.compress(uses.tobytes(), 1)], pa.binary()), pa.array([list(index)], pa.list_(pa.binary())),
                       pa.array([counts.tolist()], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(
                [c.cast(t) for c, t in zip(columns, kinds)],
                ["block", "ids", "learned", "sizes", "uses", "words", "counts"])

        # Numbers of a task's own, so that no two blocks share one.
        numbers, kinds, held = count(TaskContext.get().partitionId() << 32), None, 0
        index: dict[bytes, int] = {}
        ids, learned, sizes, uses, counts = [], [], [], array("i"), np.zeros(0, np.int64)
        for batch in batches:
            kinds = [pa.int64(), pa.list_(batch.schema.field(0).type), pa.list_(pa.bool_()), pa.list_(pa.int64()),
                     pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            for doc_id, text, learn_it in zip(*batch.columns):
                found = words(text.as_py()) + [END]
                positions = array("i", [index.setdefault(w, len(index)) for w in found])
                if len(counts) < len(index):
                    counts = np.concatenate([counts, np.zeros(len(index) + 1000, np.int64)])
                if learn_it.as_py():
                    np.add.at(counts, np.frombuffer(positions, np.int32), 1)
                uses += positions
                ids.append(doc_id.as_py())
                learned.append(learn_it.as_py())
                sizes.append(len(positions))
                held += len(found) * 6
                if held >= BLOCK_BYTES:
                    counts = counts[:len(index)]
                    yield block()
                    held, index = 0, {}
                    ids, learned, sizes, uses, counts = [], [], [], array("i"), np.zeros(0, np.int64)
        if ids:
            counts = counts[:len(index)]
            yield block()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(gather, f"block long, ids array<{kind}>, learned array<boolean>, sizes array<long>, "
                                     "uses binary, words array<binary>, counts array<long>")


def score_documents(docs: DataFrame, vocabulary: bytes, learn: Column, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score whole texts with a model learned from the rows where ``learn`` holds.

    Returns per row the id, ``learned``, ``n_tokens`` (words and one end),
    ``n_known`` (those that occur in learned texts), ``train_tokens``,
    ``base_score`` (add-one word probabilities) and ``score`` (the model's),
    both log10.  A NULL text is empty and scores its end; without learned rows
    every word is spelled out of evenly used pieces.
    """
    spark = docs.sparkSession
    blocks = store_work_table(word_blocks(docs, id_col, text_col, learn), "lm-blocks")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("position", "entry"))
    counted = store_work_table(entries.groupBy(F.col("entry.words").alias("word"))
                               .agg(F.sum("entry.counts").alias("n")), "lm-words")
    totals = counted.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("v"),
                         F.count_if(F.col("n") == 1).alias("once")).first()
    n_all, n_words = totals.n or 0, totals.v or 0
    spelled = max(totals.once or 0, 1) / n_all if n_all > 1 else 1.0
    model = spark.sparkContext.broadcast(vocabulary)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = _tokenizer(model.value)
        used = np.zeros(sp.get_piece_size(), np.int64)
        for batch in batches:
            pieces = sp.encode([w.as_py().decode() for w in batch.column(0)], num_threads=1)
            for found, n in zip(pieces, batch.column(1).to_pylist()):
                for piece in found:
                    used[piece] += n
        seen = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(used[seen])], ["piece", "n"])

    # One count per piece of the vocabulary reaches the driver, however large the corpus.
    usage = (counted.where((F.col("n") > 0) & (F.col("word") != F.lit(END))).select("word", "n")
             .mapInArrow(count_pieces, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect())
    weights = spark.sparkContext.broadcast(piece_weights(vocabulary, {r.piece: r.n for r in usage}))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arcs = weights.value
        longest = max(map(len, arcs))
        for batch in batches:
            scores = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                whole = (1 - spelled) * n / n_all if n_all else 0.0
                pieces = _NEVER if word == END else log_likelihood(word, arcs, longest) + math.log(spelled)
                if word == END and not whole:
                    whole = 1 / (n_all + n_words + 1)
                high, low = sorted((math.log(whole) if whole else _NEVER, pieces), reverse=True)
                scores.append((high + math.log1p(math.exp(low - high))) / math.log(10))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["word", "n", "score"])

    scored = counted.mapInArrow(likelihoods, "word binary, n long, score double")
    answers = (entries.select("block", "position", F.col("entry.words").alias("word")).join(scored, "word")
               .groupBy("block").agg(F.collect_list(F.struct("position", "n", "score")).alias("answers")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, learned, sizes, uses, answered = (column[row] for column in batch.columns)
                position, n, score = (answered.values.field(k).to_numpy() for k in range(3))
                by_word = np.empty((len(position), 3))
                by_word[position] = np.stack([n > 0, np.log10((n + 1) / (n_all + n_words + 1)), score], axis=1)
                size = sizes.values.to_numpy()
                used = np.frombuffer(zlib.decompress(uses.as_py()), np.int32)
                starts = np.cumsum(size) - size
                sums = np.stack([np.add.reduceat(by_word[used, k], starts) for k in range(3)])
                yield pa.RecordBatch.from_arrays(
                    [ids.values, learned.values, pa.array(size), pa.array(sums[0].astype(np.int64)),
                     pa.array(np.full(len(size), n_all, np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    ["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return (blocks.select("block", "ids", "learned", "sizes", "uses").join(answers, "block")
            .select("ids", "learned", "sizes", "uses", "answers")
            .mapInArrow(add_up, f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double")
            .withColumnRenamed("id", id_col))


def run_lm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a hash of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), read_vocabulary(), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
