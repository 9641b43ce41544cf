"""Corpus preparation: five stages over a table of documents, each working on what the one before kept.

Documents in no known language go, one document of each group of near
duplicates stays, documents that hold benchmark items go, secrets are masked,
and the rest is written as sampled token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.joins import short_batches, stored
from sigframe.llm.language import identify_language
from sigframe.llm.leaked_items import mark_leaks
from sigframe.llm.secret_scan import redact_secrets
from sigframe.llm.segmentations import sample_segmentations
from sigframe.llm.shingle_join import shingle_components
from sigframe.llm.shingles import split_by_keys
from sigframe.session import run_folder, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without words and those in none of the languages that the table declares; fill in the language found."""
    found = identify_language(docs).where("language.accepted")
    with short_batches(spark):  # stored here, so that the texts are read in these
        return stored(found.withColumn("lang", F.col("language.code")).select(docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Rows are told apart by id and text: of rows equal in both one stays, while
    rows with one id and different texts, and rows without an id, are
    documents of their own. Null ids come last.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    marked = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    groups = shingle_components(marked, key=name, words=5, percent=80).select(name, "component_id").distinct()
    ids = marked.groupBy(name).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    order = F.struct(F.isnull("doc_id"), "doc_id", name)
    placed = stored(groups.join(ids, name))
    first = placed.groupBy("component_id").agg(F.min_by(F.struct(name, "copies"), order).alias("first"))
    kept = stored(first.select("first.*"))
    # Only rows that occur again have to be brought together; the other texts are not shuffled.
    single = kept.where("copies = 1")
    sure, rest = split_by_keys(marked, name, kept, stored(placed.join(single, name, "left_anti").select(name)))
    once = rest.join(single, name, "left_semi")
    again = rest.join(kept.where("copies > 1"), name, "left_semi").dropDuplicates(["doc_id", "text"])
    return sure.unionByName(once).unionByName(again).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    marked = mark_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return marked.where(F.size("leaks") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret and count the characters again."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_segmentations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled token sequences for every document."""
    samples = sample_segmentations(F.col("text"), F.col("doc_id"))
    return docs.select("doc_id", "lang", "source", samples.alias("samples"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token sequences", encode_segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each writes Parquet that the next one reads."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
