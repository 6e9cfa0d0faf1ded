import numpy as np
from pyspark.sql import functions as F

from carelake.llm import toxicity


def test_words_ignore_case_and_punctuation():
    assert toxicity.traits("Ended, THE-End.\né 7") == (dict.fromkeys([
        b"the", b"end", b"ended", "é".encode(), b"7", b"the*", b"end*", b"ended*", b"ende*", "é*".encode(), b"7*"], 1), 5)
    assert toxicity.traits("ended ends ende ended") == (
        {b"ended": 2, b"ends": 1, b"ende": 1, b"ended*": 2, b"ends*": 1, b"ende*": 3}, 4)
    assert toxicity.traits(None) == ({}, 0)


def test_level_follows_share():
    assert [toxicity.level(n, 1000) for n in (0, 5, 20, 500)] == [0, 500, 1000, 1000]


def test_chain_feeds_earlier_categories_on():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2, (800, 3)).astype(float)
    first = x[:, 0] * x[:, 1]
    chain = toxicity.ToxicityChain.fit(("a", "b"), {b"p": 0, b"q": 1, b"r": 2}, x, np.stack([first, first], axis=1))
    assert [len(w) for w in chain.weights] == [4, 5] and chain.weights[1][3] > 1
    p = chain.predict(["p q", "p", "r", None])
    assert p[0].min() > 0.5 > p[1:].max()


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    chain = toxicity.learn_toxicity(toxicity.labelled_documents(docs, labels.where("doc_id % 3 != 0")))
    p = toxicity.toxicity_probabilities(spark, chain, "text").alias("p")
    got = (docs.join(labels.where("doc_id % 3 = 0 and toxic is not null"), "doc_id").select("lang", "quality", "toxic", p)
           .groupBy("lang", "quality", "toxic").agg(F.avg((F.col("p.toxic") >= toxicity.THRESHOLD).cast("int")).alias("said"),
                                                    F.count("*").alias("n")).collect())
    said = {(r.lang, r.quality, r.toxic): r.said for r in got}
    for lang in ("de", "en", "es", "fr"):
        assert said[lang, 1, 1] > 0.95 and said[lang, 1, 0] < 0.01 and said[lang, 0, 0] < 0.01, said
        # Half of the toxic texts of low quality are repeated or tabulated filler without any telling word.
        assert said[lang, 0, 1] >= 0.5, said


def test_empty_tables_and_nulls(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (2, "word", None)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(1, 1, None), (2, None, 1), (None, 1, 1)], "doc_id long, toxic int, quality int")
    for some in (labels, labels.limit(0)):
        chain = toxicity.learn_toxicity(toxicity.labelled_documents(docs, some))
        assert docs.select("doc_id", toxicity.toxicity_probabilities(spark, chain, "text").alias("p")).count() == 3
