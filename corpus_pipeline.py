"""Stages that turn raw documents into tokens for training a language model.

Each stage takes the documents that the one before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.llm import byte_bpe, decontamination, language_id, line_dedup, ngram_join
from brook.session import run_folder, small_batches, small_side, stage

#: Mean probability under which a text counts as being in no known language.
LEAST_SCORE = 0.3


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose text the language network assigns to a language."""
    small_batches(spark)
    network = language_id.train(docs)
    labelled = language_id.identify(docs, network)
    return labelled.where(
        (labelled.lang_pred != language_id.UNDETERMINED) & (labelled.score >= LEAST_SCORE)).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that are frequent within their source."""
    return line_dedup.drop_boilerplate(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    groups = ngram_join.near_copies(docs)
    others = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(small_side(stage(others, "pipeline")), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    leaking = stage(leaks.select("doc_id").distinct(), "pipeline")
    return docs.join(small_side(leaking), "doc_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text: ``doc_id`` and ``ids``."""
    small_batches(spark)
    return byte_bpe.encode(docs.select("doc_id", "text"), byte_bpe.read_tokenizer()).select("doc_id", "ids")


STAGES = [
    ("language identification", in_known_language),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_leaks),
    ("tokenization", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_folder(spark, "pipeline")
    for number, (_, apply) in enumerate(STAGES):
        path = f"{folder}/{number}"
        apply(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
