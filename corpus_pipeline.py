"""From raw documents to token files: the stages that prepare a training corpus.

``run(spark, folder)`` applies ``STAGES`` to the ``documents`` table of a folder.
Each stage is written as Parquet before the next one reads it, so a stopped run
loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, mixing, ngram_join, quality
from strata.llm.queries import GOOD_SCORE, quality_weights, train, write_and_read_tokens
from strata.llm.tables import table
from strata.sources.storage import shared_dir


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, set to the length of the present text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    model = train(docs, table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.where(F.col(scored.columns[-1]) >= GOOD_SCORE).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return with_length(decontaminate.remove_benchmark_text(docs, table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, quality_weights(table(spark, folder, "labels")))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix; returns where each document lies in them."""
    return write_and_read_tokens(spark, docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", remove_benchmarks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage, all stages having run in order over ``documents``."""
    docs, place = table(spark, folder, "documents"), f"{shared_dir(spark)}/strata/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
