"""Byte-level BPE: encoding with a ranked vocabulary, and decoding.

The vocabulary is a file of base64 token and rank per line.  In a short
pre-token the next merge is looked up among all its pairs.  Merging a long
one keeps its parts as a linked list and files the position of every
mergeable pair under the pair's rank.  A two-level bitmap marks the ranks in
use, so finding the next merge is a find-first-set, and positions whose pair
has changed since are skipped when they come up.  The work grows with the
length of a pre-token times its logarithm, never with its square, so one run of
a million letters is as safe as ordinary prose.

Token ids are kept as little-endian unsigned 32-bit integers, the form in
which training jobs map them.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the vocabulary: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Encoded stretches of text a worker remembers before it starts afresh.
REMEMBERED = 600_000

#: Bytes up to which a pre-token counts as short.
SHORT = 64

#: Ranks behind every pair of the vocabulary.
_NO_PAIR = 1 << 40

#: A single space between two other characters always opens a pre-token, so text may be cut there.
_CUT = re.compile(r" (?<=\S )(?=\S)")


class RankQueue:
    """Positions by merge rank, lowest rank and then leftmost position first.

    ``top`` marks the words in use, and a word the ranks in use; both are plain integers.
    """

    __slots__ = ("shift", "mask", "top", "words", "buckets")

    def __init__(self, n_ranks: int) -> None:
        self.shift = (isqrt(n_ranks) + 1).bit_length()
        self.mask = (1 << self.shift) - 1
        self.top = 0
        self.words = [0] * ((n_ranks >> self.shift) + 1)
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], position)
        else:
            self.buckets[rank] = [position]
            word = rank >> self.shift
            self.words[word] |= 1 << (rank & self.mask)
            self.top |= 1 << word

    def pop(self) -> tuple[int, int]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = (word << self.shift) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.words[word] = bits = bits & (bits - 1)
        if not bits:
            self.top &= self.top - 1
        return rank, bucket[0]


class Encoder(dict):
    """Maps a stretch of text to its ids; remembers what it has encoded.

    A pre-token is a stretch too, so both are remembered in one place.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.queue = RankQueue(len(ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.tokens = {rank: token for token, rank in ranks.items()}

    def merge_short(self, piece: bytes) -> list[int]:
        """The ids of one short pre-token."""
        ranks, rank_of = self.ranks, self.ranks.get
        cuts = list(range(len(piece) + 1))
        pair = [rank_of(piece[i:i + 2], _NO_PAIR) for i in cuts[:-2]]
        while pair and (rank := min(pair)) < _NO_PAIR:
            i = pair.index(rank)
            del pair[i], cuts[i + 1]
            if i < len(pair):
                pair[i] = rank_of(piece[cuts[i]:cuts[i + 2]], _NO_PAIR)
            if i:
                pair[i - 1] = rank_of(piece[cuts[i - 1]:cuts[i + 1]], _NO_PAIR)
        return [ranks[piece[start:end]] for start, end in pairwise(cuts)]

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) <= SHORT:
            return self.merge_short(piece)
        rank_of, n = ranks.get, len(piece)
        after, before = list(range(1, n + 3)), list(range(-1, n + 2))
        # Rank of the pair that starts at a position; the last two entries stand for "before the first" and "no pair".
        pair = [rank_of(piece[i:i + 2], _NO_PAIR) for i in range(n - 1)] + [_NO_PAIR, _NO_PAIR]
        queue = self.queue  # empty again after every pre-token
        push, pop = queue.push, queue.pop
        # Only a pair that ranks before both neighbours can be next; the others wait until a neighbour has merged.
        left = _NO_PAIR
        for i in range(n - 1):
            rank = pair[i]
            if rank < left and rank <= pair[i + 1]:
                push(rank, i)
            left = rank
        while queue.top:
            rank, i = pop()
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            pair[gone] = _NO_PAIR
            own = pair[i] = rank_of(piece[i:after[end]], _NO_PAIR) if end < n else _NO_PAIR
            right = pair[end] if end < n else _NO_PAIR
            left = _NO_PAIR
            if i:
                j = before[i]
                left = pair[j] = rank_of(piece[j:end], _NO_PAIR)
                further = pair[before[j]] if j else _NO_PAIR
                if left < further and left <= own:
                    push(left, j)
                elif further <= left and further < _NO_PAIR and (before[j] == 0 or further < pair[before[before[j]]]):
                    push(further, before[j])
            if own < left and own <= right:
                push(own, i)
            elif right < own and right <= pair[after[end]]:
                push(right, end)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def __missing__(self, stretch: str) -> bytes:
        found = []
        for piece in self.split(stretch):
            packed = self.get(piece)
            if packed is None:
                ids = self.merge(piece.encode("utf-8", "replace"))
                packed = struct.pack(f"<{len(ids)}I", *ids)
                if len(piece) < 64:
                    self[piece] = packed
            found.append(packed)
        if len(found) == 1:
            return found[0]
        out = b"".join(found)
        if len(stretch) < 64:
            self[stretch] = out
        return out

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text (NULL: none)."""
        if not text:
            return b""
        if len(self) > REMEMBERED:
            self.clear()
        first, *rest = _CUT.split(text)
        return self[first] + b"".join([self[" " + part] for part in rest])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_encoder(ranks_file: bytes) -> Encoder:
    """The encoder of a rank file's content; a worker builds it once."""
    lines = (line.split() for line in ranks_file.splitlines() if line.strip())
    return Encoder({base64.b64decode(token): int(rank) for token, rank in lines})


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the English vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks_file: bytes, *, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens`` and packed ``ids`` of the whole text.

    A NULL text counts as empty and has no ids.  Rows keep their order of
    arrival; repeated rows are encoded each; other columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (source.mapInArrow(encode, f"id {source.schema['id'].dataType.simpleString()}, ids binary")
            .select(F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"))


def decode_documents(encoded: DataFrame, ranks_file: bytes, *, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` ids (``ids``) turned back into bytes: id, ``n_tokens``, ``ids`` and ``decoded``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(ranks_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks.value)
        for batch in batches:
            texts = [encoder.decode(ids.as_py()) for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["id", "n_tokens", "ids", "decoded"])

    source = encoded.select(F.col(id_col).alias("id"), "n_tokens", F.coalesce("ids", F.lit(b"")).alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(decode, f"id {kind}, n_tokens long, ids binary, decoded binary")
            .withColumnRenamed("id", id_col))


def run_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and report counts and digests of both."""
    ranks = read_ranks()
    encoded = encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
