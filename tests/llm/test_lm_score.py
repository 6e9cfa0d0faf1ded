import math
import zlib
from collections import Counter

from pyspark.sql import functions as F

from carelake.llm import lm_score


def _all_segmentations(text, weights):
    if not text:
        return 1.0
    return sum(math.exp(weights[text[:k]]) * _all_segmentations(text[k:], weights)
               for k in range(1, len(text) + 1) if text[:k] in weights)


def test_forward_recursion_sums_every_segmentation():
    weights = {p: math.log(w) for p, w in {b" ": .1, b"a": .2, b"b": .1, b"ab": .05, b" a": .3, b"ba": .07}.items()}
    for word in (b"abab", b"a", b"bbaab"):
        got = lm_score.log_likelihood(word, weights, 2)
        assert math.isclose(math.exp(got), _all_segmentations(b" " + word, weights))


def test_scores_match_plain_counts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-5, None), (-6, " \n"), (-6, " \n")], docs.schema)).repartition(3)
    rows = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in docs.collect()]
    learned = Counter(w for i, ws in rows if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    n, v = sum(learned.values()), len(learned)
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    got = sorted(lm_score.score_documents(docs, lm_score.read_vocabulary(), learn).collect())
    for r, (i, ws) in zip(got, sorted(rows, key=lambda x: x[0]), strict=True):
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (i, len(ws), sum(w in learned for w in ws), n)
        assert r.learned == (zlib.crc32(str(i).encode()) % 7 != 2)
        assert math.isclose(r.base_score, sum(math.log10((learned[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    assert lm_score.score_documents(docs.limit(0), lm_score.read_vocabulary(), learn).collect() == []


def test_text_of_the_corpus_scores_above_shuffled_letters(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("length(text) > 300").select("doc_id", "text")
    backwards = docs.select(-F.col("doc_id") - 1, F.reverse("text"))
    got = {r.doc_id: r.score / r.n_tokens for r in lm_score.score_documents(
        docs.union(backwards), lm_score.read_vocabulary(), (F.col("doc_id") >= 0) & (F.col("doc_id") % 3 == 0)).collect()}
    pairs = [(s, got[-i - 1]) for i, s in got.items() if i >= 0 and i % 3]
    assert sum(a > b for a, b in pairs) > 0.95 * len(pairs)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "some text", 3.0), (2, None, None)], "doc_id long, text string, score double")
    got = lm_score.score_documents(docs, lm_score.read_vocabulary(), F.lit(None).cast("boolean")).collect()
    assert len(got) == 2 and all(math.isfinite(r.score) and r.train_tokens == r.n_known == 0 for r in got)
