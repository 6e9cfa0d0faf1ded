import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_in_turn(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "language", "near_duplicates", "mix", "tokens"]
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts[0] * 0.7 < counts[2] <= counts[1] < counts[0] and counts[3] < counts[2]
    encoded = corpus_pipeline.encode_tokens(spark, docs, sf_dir)
    assert encoded.count() == counts[4] and encoded.agg(F.min("n_tokens")).first()[0] >= 0


def test_odd_documents(spark, sf_dir):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "some words here", "en", "a", 15),
            (3, "some words here", "en", "a", 15), (4, "some words here", None, None, 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, sf_dir).collect()
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, sf_dir).orderBy("doc_id").collect()] == [1, 3]


def test_nothing_to_learn_from_rejects_nothing(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"some clean words {k}", None, "a", 18) for k in range(5)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    tables = {"empty": [], "nulls": [(1, None), (2, None)], "strangers": [(77, 1), (78, 0)], "one_kind": [(1, 1), (2, 1), (3, 1)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == 5, name
    letterless = docs.limit(1).withColumn("text", F.lit("12 34"))
    assert corpus_pipeline.keep_known_languages(spark, docs.union(letterless), "").count() == 5


def test_missing_and_repeated_ids_lose_no_document(spark):
    texts = ["the river rose over night", "seven lamps burn in the hall", "bread and salt for every guest",
             "a ladder leans on the barn", "nobody counted those old coins"]
    rows = [(i, text, "en", "a", len(text)) for i, text in zip((None, None, 7, 7, 8), texts)]
    docs = spark.createDataFrame(rows + [(None, texts[4], "en", "a", len(texts[4]))],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {r[:2] for r in rows} and kept.count() == 5
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert sorted(r.text for r in mixed.collect()) == sorted(texts)


def test_extra_columns_come_through_unchanged(spark, sf_dir):
    extra = ["uses", "_key", "key", "_use", "row", "component_id", "size", "text.raw"]
    docs = spark.createDataFrame([(i, text, "en", "a", 30, *[f"{c}{i}" for c in extra]) for i, text in enumerate(
        ("the river rose over night", "seven lamps burn in the hall", "bread and salt for every guest"))],
        ["doc_id", "text", "lang", "source", "n_chars", *extra])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_dir)
        assert sorted(out.collect()) == sorted(docs.collect()), name
    assert corpus_pipeline.encode_tokens(spark, docs, sf_dir).count() == 3
