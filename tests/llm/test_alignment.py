import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from carelake.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, n), "rb").read() for n in (alignment.BYTE_BPE_FILE, alignment.PIECE_BPE_FILE)]


def _plain(texts, files):
    """Every count and group of the texts by comparing all tokens of one side with all of the other."""
    a, b = Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    letters = alignment.byte_letters()
    docs, held = [], Counter()
    for text in texts:
        spans = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            sides = [[(i, bytes(letters[c] for c in a.id_to_token(i))) for i in ids],
                     [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                       else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
            if all(b"".join(t for _, t in side) == (" " + text).encode() for side in sides):
                for side in sides:
                    at, found = 0, []
                    for i, token in side:
                        found.append((i, at, at + len(token)))
                        at += len(token)
                    spans.append(found)
        spans = spans or [[], []]
        links = [(i, j) for i, s, e in spans[0] for j, x, y in spans[1] if s < y and x < e]
        held.update(set(links))
        groups, start = [], 0
        for cut in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in spans))
            start = cut
        docs.append((len(spans[0]), len(spans[1]), ";".join(groups), links))
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, text.count(";") + bool(text), len(links), sum(held[x] == best[x[0]] for x in links),
             sum(held[x] for x in links), text) for n_a, n_b, text, links in docs]


# Texts made up for the test: special tokens as plain text, odd white space, emoji, signs of other scripts.
ODD = [None, "", " ", "x", "<|endoftext|> and </s> <unk>", "two  spaces\n\n\tand a tab ", "▁already▁marked", "naïve café 🤷🏽‍♀️ ok",
       "数据处理 и данные", "the cat sat on the mat", "the cat sat on the mat", "a" * 500, "<0x41>A", "\x00 nul", "ﬁ ½ Å Å"]


def test_against_comparing_all_tokens(spark, data_root, files):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").limit(40).collect()]
    texts = [t[:3000] if t else t for t in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    aligned = alignment.align_documents(docs.repartition(3), *files)
    got = alignment.rate_links(aligned, 32000).orderBy("doc_id").collect()
    want = _plain(texts, files)
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in got] == want
    assert want[0][0] == want[1][0] == 0 and want[7][0] > 0


def test_long_text(spark, files):
    text = "one long line without an end and " * 40_000
    docs = spark.createDataFrame([(1, text), (2, None), (3, "short")], "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r for r in alignment.align_documents(docs, *files).select("doc_id", "n_a", "n_groups", "groups").collect()}
    assert rows[1].n_a > 250_000 and rows[1].groups.count(";") == rows[1].n_groups - 1
    assert (rows[2].n_a, rows[2].groups) == (0, "") and rows[3].n_a > 0


def test_new_stretches_are_encoded_a_few_at_a_time(files, monkeypatch):
    aligner, sizes = alignment.Aligner(*files), []
    learn = aligner.learn
    monkeypatch.setattr(aligner, "learn", lambda new: (sizes.append(len(new)), learn(new)))
    texts = [" ".join(f"word{i}" for i in range(2 * alignment.ENCODED + 1)), "word1 word2"]
    found = aligner.align(texts)
    assert sizes == [alignment.ENCODED, alignment.ENCODED, 1]
    assert found["n_a"][0] == len(aligner.a.encode(" " + texts[0], add_special_tokens=False).ids)
    assert found["n_b"].tolist() == [len(ids) for ids in aligner.b.encode(texts)]


def test_empty_table_and_digest(spark, data_root, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(alignment.align_documents(docs, *files), 32000).collect() == []
    rows = alignment.run_tokenizer_alignment(spark, f"{data_root}/sf0.001").collect()
    aligned = alignment.align_documents(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), *files)
    groups = {r.doc_id: r.groups for r in aligned.select("doc_id", "groups").collect()}
    assert len(rows) == len(groups)
    assert all(r.groups_sha256 == (hashlib.sha256(groups[r.doc_id].encode()).hexdigest() if r.n_a else "") for r in rows)
