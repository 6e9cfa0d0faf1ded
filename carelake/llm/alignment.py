"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes.  Every token points to the token that
reaches farthest to the right among those it overlaps; following the pointers,
two steps at once, then four, and so on, ends at the last token before a byte
where both tokenizers cut.  Tokens that end at the same one form a group, the
smallest piece of text that both can express.  A whole chunk of documents is
solved at once in numpy.

How often two tokens meet is counted over all documents.  Documents are kept in
blocks, and a block asks once for each pair of tokens it holds, so a pair found
in every document costs one row a block.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from carelake.sources.sinks import store_work_table

BYTE_BPE_FILE, PIECE_BPE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text aligned at once, and bytes of text in a block (a longer document is a chunk or a block of its own).
CHUNK, BLOCK = 1 << 20, 1 << 25
#: Stretches of text a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Stretches encoded at once; the tokenizer's own results take far more memory than the ids kept of them.
ENCODED = 5_000

#: A single space between two other characters, where texts may be cut.
_CUT = re.compile(r" (?<=\S )(?=\S)")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes.

    Visible Latin-1 characters stand for their own byte, the other bytes
    follow in order from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary(NamedTuple):
    """Token bytes by id, their lengths, and all ids in print after the first separator, then after the next."""

    tokens: list[bytes]
    lengths: np.ndarray
    printed: np.ndarray


def vocabulary(tokens: list[bytes], marks: tuple[str, ...]) -> Vocabulary:
    printed = [f"{mark}{i}".encode() for mark in marks for i in range(len(tokens))]
    return Vocabulary(tokens, np.array([len(t) for t in tokens]), np.array(printed))


class Stretches(dict):
    """Numbers stretches of text in the order they are first met; ``new`` lists those without tokens yet."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, stretch: str) -> int:
        self.new.append(stretch)
        self[stretch] = number = len(self) + 1  # 0 stands for a stretch without tokens
        return number


class TokenLists:
    """Token ids of numbered stretches, kept end to end."""

    def __init__(self) -> None:
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def extend(self, lists: list[list[int]]) -> None:
        ends = np.cumsum([len(x) for x in lists]) + len(self.ids)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(lists), np.int32)])
        self.ends = np.concatenate([self.ends, ends])

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the stretches with these numbers, one after the other, and how many each has."""
        ends = self.ends[numbers]
        n = ends - self.ends[np.maximum(numbers - 1, 0)]
        place = np.arange(n.sum()) + np.repeat(ends - np.cumsum(n), n)
        return self.ids[place].astype(np.int64), n


class Aligner:
    """Two loaded tokenizers: a byte-level BPE (A) and a piece BPE that puts a space before the text (B).

    Stretches of text that come up again are not encoded again.
    """

    def __init__(self, byte_bpe: bytes, piece_bpe: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker a core
        self.a = Tokenizer.from_str(byte_bpe.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
        letters, b = byte_letters(), self.b
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.vocab_a = vocabulary([bytes(letters[c] for c in name if c in letters) for name in names], (",", ";", ""))
        self.vocab_b = vocabulary(
            [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
             for i in range(b.get_piece_size())], (",", "|"))
        # Neither side joins a space to what stands before it, so texts may be cut there.
        self.cuts = not any(b" " in t.lstrip(b" ") for t in self.vocab_b.tokens)
        self.forget()

    def forget(self) -> None:
        self.stretches, self.lists_a, self.lists_b = Stretches(), TokenLists(), TokenLists()

    def learn(self, new: list[str]) -> None:
        """Encode new stretches; one that a tokenizer does not give back byte by byte has no tokens in either."""
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + s for s in new], add_special_tokens=False)]
        ids_b = self.b.encode(new, num_threads=1)
        token_a, token_b = self.vocab_a.tokens.__getitem__, self.vocab_b.tokens.__getitem__
        for i, stretch in enumerate(new):
            raw = b" " + stretch.encode("utf-8", "replace")
            if b"".join(map(token_a, ids_a[i])) != raw or b"".join(map(token_b, ids_b[i])) != raw:
                ids_a[i] = ids_b[i] = []
        self.lists_a.extend(ids_a)
        self.lists_b.extend(ids_b)

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both sides, the ids of all texts and how many each text has."""
        if len(self.stretches) > REMEMBERED:
            self.forget()
        parts = [(_CUT.split(t) if self.cuts else [t]) if t else [] for t in texts]
        text_of = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        numbers = np.fromiter(map(self.stretches.__getitem__, chain.from_iterable(parts)), np.int64, len(text_of))
        for start in range(0, len(self.stretches.new), ENCODED):
            self.learn(self.stretches.new[start:start + ENCODED])
        self.stretches.new = []
        # One stretch without tokens leaves its whole text without.
        lost = np.zeros(len(texts), bool)
        lost[text_of[self.lists_a.of(numbers)[1] == 0]] = True
        numbers[lost[text_of]] = 0
        found = [lists.of(numbers) for lists in (self.lists_a, self.lists_b)]
        return [(ids, np.bincount(text_of, n, len(texts)).astype(np.int64)) for ids, n in found]

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Counts, printed groups and linked id pairs of every text (see ``align_documents``)."""
        (a, n_a), (b, n_b) = self.tokens(texts)
        end_a, end_b = np.cumsum(self.vocab_a.lengths[a]), np.cumsum(self.vocab_b.lengths[b])
        cuts, at_a, at_b = holders(end_a, end_b)
        group_a, group_b = token_groups(end_a, end_b, at_a, at_b)

        # Every stretch between two neighbouring cuts lies in one token of each side: that is a link.
        doc_a = np.repeat(np.arange(len(texts)), n_a)
        link_a = at_a[cuts]
        width = len(self.vocab_a.tokens) * len(self.vocab_b.tokens)
        linked = np.sort(doc_a[link_a] * width + a[link_a] * len(self.vocab_b.tokens) + b[at_b[cuts]])
        changes = np.flatnonzero(np.diff(linked, prepend=-1))
        times, linked = np.diff(changes, append=len(linked)), linked[changes]

        opens_a = np.diff(group_a, prepend=-1) > 0
        first = np.diff(doc_a, prepend=-1) > 0
        text, lengths = self.printed_groups(a, b, group_a, group_b, np.where(first, 2, opens_a))
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum(n_a) + np.cumsum(n_b)]
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(doc_a[opens_a], minlength=len(texts)),
                "n_links": np.bincount(doc_a[link_a], minlength=len(texts)), "text": text, "text_ends": ends,
                "pairs": linked % width, "times": times,
                "pair_ends": np.cumsum(np.bincount(linked // width, minlength=len(texts)))}

    def printed_groups(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
                       mark_a: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups in print, ``a1,a2|b1;a3|b2``, and the printed length of every token in that order."""
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        place_a = np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]
        place_b = np.arange(len(b)) + np.cumsum(size_a)[group_b]
        opens_b = np.diff(group_b, prepend=-1) > 0
        wide = max(self.vocab_a.printed.itemsize, self.vocab_b.printed.itemsize)
        printed = np.empty(len(a) + len(b), f"S{wide}")
        printed[place_a] = self.vocab_a.printed[mark_a * len(self.vocab_a.tokens) + a]
        printed[place_b] = self.vocab_b.printed[opens_b * len(self.vocab_b.tokens) + b]
        return printed.tobytes().replace(b"\0", b""), np.char.str_len(printed)


def holders(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a token of either side ends, and for every byte offset the token of each side that reaches it."""
    size = int(end_a[-1]) + 1 if len(end_a) else 1
    ends = np.zeros((2, size), np.int32)
    ends[0, end_a] = ends[1, end_b] = 1
    reached = np.cumsum(ends, axis=1, dtype=np.int32) - ends
    return np.flatnonzero(ends.any(axis=0)), reached[0], reached[1]


def token_groups(end_a: np.ndarray, end_b: np.ndarray, at_a: np.ndarray,
                 at_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of the tokens of both sides, by pointer jumping.

    ``end_a`` and ``end_b`` are where the tokens end in the same bytes;
    ``at_a`` and ``at_b`` are the tokens that reach an offset (``holders``).
    """
    n = len(end_a)
    own, over = np.arange(n), at_b[end_a]
    # Where both end together, the token of A is the last of its group and points to itself.
    target = np.concatenate([np.where(end_b[over] > end_a, n + over, own), at_a[end_b]])
    last = target[:n] == own
    while True:
        further = target[target]
        if np.array_equal(further, target):
            break
        target = further
    group = (np.cumsum(last) - 1)[target]
    return group[:n], group[n:]


@lru_cache(maxsize=1)
def load_aligner(byte_bpe: bytes, piece_bpe: bytes) -> Aligner:
    """The aligner of two vocabulary files' contents; a worker builds it once."""
    return Aligner(byte_bpe, piece_bpe)


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), values)


def align_documents(docs: DataFrame, byte_bpe: bytes, piece_bpe: bytes, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: how the tokens of both tokenizers group and meet.

    ``byte_bpe`` and ``piece_bpe`` are the contents of the vocabulary files.
    Returns the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (overlapping
    token pairs), ``groups`` in print (``a1,a2|b1;a3|b2,b3``), and for
    ``rate_links`` the document's ``block``, its distinct ``pairs`` of linked
    ids and how many ``times`` each is linked.

    A text that is NULL, empty, or not given back byte by byte by both
    tokenizers has no tokens: counts are 0 and ``groups`` is empty.  Repeated
    rows are documents of their own; other columns are not read.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_bpe, piece_bpe))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(*files.value)
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)])
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + CHUNK, side="right")))
                found = aligner.align(batch.column(1)[start:stop].to_pylist())
                n = stop - start
                text_ends = pa.py_buffer(np.concatenate(([0], found["text_ends"])).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], *[pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                     pa.StringArray.from_buffers(n, text_ends, pa.py_buffer(found["text"])),
                     pa.array(np.full(n, block)), _lists(found["pair_ends"], pa.array(found["pairs"])),
                     _lists(found["pair_ends"], pa.array(found["times"], pa.int64()))],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "pairs", "times"])
                filled += sizes[stop - 1] - before
                if filled >= BLOCK:
                    block, filled = block + 1, 0
                start = stop

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"{c} long" for c in ("n_a", "n_b", "n_groups", "n_links"))
    return source.mapInArrow(align, f"id {source.schema['id'].dataType.simpleString()}, {counts}, groups string, "
                                    "block long, pairs array<long>, times array<long>").withColumnRenamed("id", id_col)


def rate_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents and drop their pairs.

    The count of an id pair is the number of documents that link it.
    ``count_sum`` adds the counts of all links of a document; ``n_best`` is how
    many of its links have the highest count among those of their first token,
    ties included.  ``pieces`` is the size of the second vocabulary.
    """
    stored = store_work_table(aligned, "aligned-documents")
    held = store_work_table(stored.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair")
                            .agg(F.count(F.lit(1)).alias("docs")), "aligned-pairs")
    # A token has at most as many partners as the other vocabulary has entries.
    partners = Window.partitionBy(F.floor(F.col("pair") / pieces))
    counts = (held.groupBy("pair").agg(F.sum("docs").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(partners)))
    asked = held.select("block", "pair").join(counts, "pair")

    kept = [f for f in stored.schema if f.name not in ("block", "pairs", "times")]
    names = [f.name for f in kept]

    def rate(docs: pa.Table, known: pa.Table) -> pa.Table:
        pair, count, best = (known.column(c).to_numpy() for c in ("pair", "count", "best"))
        order = np.argsort(pair)
        pairs, times = (docs.column(c).combine_chunks() for c in ("pairs", "times"))
        at = order[np.searchsorted(pair[order], pairs.flatten().to_numpy())]
        times, lengths = times.flatten().to_numpy(), pairs.value_lengths().to_numpy()
        ends = np.concatenate(([0], np.cumsum(lengths)))
        sums = [np.diff(np.concatenate(([0], np.cumsum(times * x[at])))[ends]) for x in (best.astype(np.int64), count)]
        return (docs.select(names).append_column("n_best", pa.array(sums[0], pa.int64()))
                .append_column("count_sum", pa.array(sums[1], pa.int64())))

    return (stored.groupBy("block").cogroup(asked.groupBy("block"))
            .applyInArrow(rate, StructType([*kept, StructField("n_best", LongType()), StructField("count_sum", LongType())])))


def run_tokenizer_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the two tokenizers on all documents and rate their links by corpus counts."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_BPE_FILE, PIECE_BPE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    aligned = align_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"), pieces)
