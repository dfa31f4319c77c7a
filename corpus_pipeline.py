"""From raw documents to packed training sequences.

Five stages: drop documents of low quality, keep one of each group of near-duplicates, take out
benchmark passages, blank out secrets, and pack what is left into sequences.
Each stage gets the table that the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.byte_classifier import THRESHOLD, learn_quality, quality_score
from contrail.llm.decontamination import is_contaminated, with_contamination
from contrail.llm.near_duplicates import keep_one_of_each
from contrail.llm.packing import TOKENIZER, pack_documents
from contrail.llm.secret_scan import redact_secrets
from contrail.llm.stored import small_batches, stored, unused_name
from contrail.llm.token_units import read_tokenizer


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, if there is one, set to the length of the text as it is now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the folder's ``labels``, takes for good.

    Null texts are judged like empty ones, and repeated rows alike.
    """
    small_batches(spark)
    network = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused_name(docs, "score")
    return docs.withColumn(score, quality_score(network)(F.col("text"))).filter(F.col(score) >= THRESHOLD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Texts without words, null ones too, repeat nothing and stay.
    """
    small_batches(spark)
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the folder's ``benchmark``.

    Where one word in twenty or more lies in such passages, the whole document goes.
    """
    small_batches(spark)
    found = unused_name(docs, "found")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    marked = with_contamination(docs, benchmark, found, keep_text=True)
    kept = marked.filter(~is_contaminated(F.col(found)))
    return _with_length(kept.withColumn("text", F.coalesce(F.col(found)["clean_text"], F.col("text"))).drop(found))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced; null texts stay null."""
    small_batches(spark)
    return _with_length(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in which training sequence."""
    small_batches(spark)
    return pack_documents(docs, read_tokenizer(TOKENIZER), keep_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", blank_out_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
