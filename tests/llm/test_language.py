import math
from collections import Counter

from pyspark.sql import functions as F

from carelake.llm import language


def test_code_length_follows_the_escape_chain():
    trees = language.ContextTrees.learn({"xx": Counter(language._grams(language._padded("abab")))})
    # After "a" only "b" was seen, twice; the longer context "   a" has shown "b" once.
    assert math.isclose(trees.cost(b"   ab", 0), -math.log(1 / 2))
    # "z" was never seen: an escape in every known context, then one of 256 bytes.
    escapes = [(1, 1), (1, 1), (1, 1), (2, 1), (4, 2)]
    assert math.isclose(trees.cost(b"   az", 0), sum(-math.log(d / (n + d)) for n, d in escapes) + math.log(256))


def test_held_out_documents_are_recognised(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language.run_language_identification(spark, sf_dir)
    held = found.where("held_out").join(docs, "doc_id").where("lang_pred != 'und'")
    right = held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97 and found.count() == docs.count()


def test_odd_texts_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, score string"
    docs = spark.createDataFrame([(1, "the cat and the hat", "en", "x"), (2, "le chat et la souris", "fr", None),
                                  (3, None, "en", None), (4, "text", None, None), (4, "123 !?", "fr", None)], schema)
    trees = language.learn_languages(docs)
    assert trees.languages == ["en", "fr"]
    got = docs.select("doc_id", language.predicted_language(spark, trees, "text").alias("p")).collect()
    assert [(r.doc_id, r.p.lang) for r in got if r.p.lang == "und"] == [(3, "und"), (4, "und")]
    assert {r.p.lang for r in got[:2]} == {"en", "fr"} and all(0 <= r.p.score <= 1 for r in got)
    empty = language.learn_languages(docs.limit(0))
    assert docs.select(language.predicted_language(spark, empty, "text").alias("p")).first().p.lang == "und"
    assert trees.predict("the hat " * 50000)[0] == "en"
