"""The corpus pipeline: from raw documents to token ids of a deduplicated, balanced mix.

Each stage reads what the stage before it kept, from Parquet, and its decisions
take effect: rejected documents are gone for all later stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm import bpe, language, mixing, simhash, toxicity
from carelake.sources.sinks import store_work_table

#: A language must hold at least this share of the probability.
SURE = 0.5


def whole(docs: DataFrame) -> Column:
    """All columns of a document as the one column ``row``, so that none clashes with a stage's own."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity chain, learned from the labels, does not call toxic; all if it learned nothing."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    chain = toxicity.learn_toxicity(toxicity.labelled_documents(docs, labels))
    return docs.where(~toxicity.is_toxic(toxicity.toxicity_probabilities(spark, chain, "text")["toxic"]))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go.

    If no document names its language, every text with letters stays.
    """
    trees = language.learn_languages(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predicted_language(spark, trees, "text")["score"] >= SURE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; one without an id only if none has one.

    Rows are told apart by a stored key, so missing and repeated ids cost no document.
    """
    keyed = store_work_table(docs.select(F.monotonically_increasing_id().alias("key"), whole(docs)), "corpus-keyed")
    texts = keyed.select("key", "row.doc_id", "row.text")
    groups = simhash.near_duplicates(texts, id_col="key").select("key", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "print", "key")
    kept = (texts.select("key", "doc_id", F.xxhash64("text").alias("print")).join(groups, "key")
            .groupBy("component_id").agg(F.min_by("key", order).alias("key")))
    return keyed.join(kept, "key", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as often as the mix to the sources' target weights uses them: never, or up to three times."""
    # The key follows from the row itself, so the same documents give the same mix; equal rows are numbered.
    alike = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(*[F.col(f"`{c}`") for c in docs.columns])
    key = F.concat_ws("/", "doc_id", F.hex(F.xxhash64("text")), F.row_number().over(alike))
    keyed = store_work_table(docs.select(key.alias("key"), whole(docs)), "corpus-keyed")
    mixed = mixing.mix_documents(keyed.select("key", "row.text", F.array("row.source").alias("sources")), id_col="key")
    return (keyed.join(mixed.where("uses > 0").select("key", "uses"), "key")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("uses")))).select("row.*"))


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_work_table(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
