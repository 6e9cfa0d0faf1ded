import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import bpe


@pytest.fixture(scope="module")
def library():
    encoder = bpe.load_encoder(bpe.read_ranks())
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def _ids(text):
    return np.frombuffer(bpe.load_encoder(bpe.read_ranks()).encode(text), "<u4").tolist()


@settings(max_examples=600, deadline=None)
@given(st.text(st.sampled_from(list("aetsh  \n\t'.,19éß日  \u0085\x1c\x1f🙂<|>")), max_size=60) | st.text(max_size=40))
def test_ids_equal_the_library(library, text):
    assert _ids(text) == library.encode_ordinary(text)
    assert bpe.load_encoder(bpe.read_ranks()).decode(bpe.load_encoder(bpe.read_ranks()).encode(text)) == text.encode()


def test_long_pretokens_and_special_strings(library):
    rnd = random.Random(2)
    for text in ("ab" * 3000, "".join(rnd.choice("etaoinshr") for _ in range(20000)), "<|endoftext|> it's", "aaaa" * 500):
        assert _ids(text) == library.encode_ordinary(text)


def test_short_pretokens_merge_without_the_queue_to_the_same_ids(library, monkeypatch):
    encoder = bpe.load_encoder(bpe.read_ranks())
    rnd = random.Random(3)
    # Made-up words around the length from which the queue pays.
    words = ["".join(rnd.choice("etaoinshré") for _ in range(n)).encode()[:n] for n in range(2, bpe.SHORT + 4) for _ in range(20)]
    found = [encoder.merge(w) for w in words]
    monkeypatch.setattr(bpe, "SHORT", 0)
    assert found == [encoder.merge(w) for w in words]
    monkeypatch.undo()
    monkeypatch.setattr(encoder, "queue", None)
    short = [len(w) <= bpe.SHORT for w in words]
    assert [ids for ids, s in zip(found, short) if s] == [encoder.merge(w) for w, s in zip(words, short) if s]


def test_documents_round_trip(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-1, None), (-2, ""), (-2, "")], "doc_id long, text string"))
    ranks = bpe.read_ranks()
    back = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(back) == docs.count()
    assert all(r.decoded.decode() == texts[r.doc_id] and r.n_tokens * 4 == len(r.ids) for r in back)
    assert bpe.encode_documents(docs.limit(0), ranks).collect() == []
