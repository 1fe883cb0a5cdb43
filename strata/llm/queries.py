"""The corpus operators applied to the tables of a folder, each to its whole table.

Every function takes ``(spark, folder)`` and returns one row per document or page,
with digests of what the operator produced instead of the texts themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    collocations,
    decontaminate,
    exact_dedup,
    html_text,
    line_dedup,
    mixing,
    ngram_join,
    passage_dedup,
    pii,
    quality,
    source_audit,
    token_files,
    vector_search,
)
from strata.llm.tables import table, text_key, texts
from strata.sources.storage import shared_dir

#: Texts scoring below this count as bad.
GOOD_SCORE = 0.3
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated 400-byte strings take from each document."""
    docs = table(spark, folder, "documents")
    changed, keys = passage_dedup.remove_repeated_passages(docs)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    none = F.lit(0).cast("long")
    whole = texts(docs).select(
        "doc_id",
        text_key().alias("text_key"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        none.alias("n_removed"),
        none.alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
    return changed.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    ).unionByName(passage_dedup.other_rows(whole, keys).drop("text_key"))


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: bad documents are drawn a quarter as readily."""
    return labels.where(F.col("quality").isNotNull()).select(
        "doc_id", F.when(F.col("quality") == 0, 0.25).otherwise(1.0).alias("weight")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    weights = quality_weights(table(spark, folder, "labels"))
    return mixing.mix_sources(table(spark, folder, "documents"), weights).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_dedup.mark_exact_duplicates(table(spark, folder, "documents"))


def token_digest(documents: DataFrame) -> DataFrame:
    """Position, number and checksum of the token ids of each document read from token files."""
    return documents.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def write_and_read_tokens(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes token files of ``docs`` to a new folder under the shared one, and reads them back.

    ``tokenizer_dir`` holds the vocabulary; by default the environment names it in ``TOKENIZER_DIR``.
    """
    path = f"{shared_dir(spark)}/strata/tokens/{uuid.uuid4().hex}"
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(docs, path, vocabulary, END_ID)
    return token_digest(token_files.read_token_files(spark, path))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the token files of the corpus."""
    return write_and_read_tokens(spark, table(spark, folder, "documents"))


def train(docs: DataFrame, labels: DataFrame) -> quality.AdditiveModel:
    """The quality model, learned without the held-out documents."""
    return quality.train_quality_model(docs, labels.where(~quality.held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be labelled good."""
    docs = table(spark, folder, "documents")
    model = train(docs, table(spark, folder, "labels"))
    return quality.score_quality(docs, model, ["doc_id"]).select(
        "doc_id",
        quality.held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data found in each document."""
    found = pii.personal_data(table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS],
        F.sha2(_listed(of(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class, group and number of links of each document."""
    return ngram_join.join_near_duplicates(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = html_text.extract_main_text(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = decontaminate.benchmark_hits(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    n_hit = decontaminate.hit_words(F.col("hits"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated lines take from each document."""
    found = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_audit.source_divergence(table(spark, folder, "documents"))
