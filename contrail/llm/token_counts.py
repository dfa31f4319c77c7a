"""Token counts: how many tokens each text has for a given byte-level tokenizer.

Arrow functions return only lengths.  Batches are cut by bytes, not by rows, and
long texts at boundaries that no token crosses (see ``token_units``).
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text_arrays import text_function
from contrail.llm.token_units import encoder, read_tokenizer

TOKENIZER = "byte_bpe_50k.json"
CONTEXT = 512


def token_count(tokenizer: str) -> Callable[[Column], Column]:
    """A column function that counts a text's tokens; ``tokenizer`` is the text of its file.

    Nothing is truncated, padded or added.  A null text counts as empty and has no tokens.
    """
    return text_function(lambda column: pa.array(encoder(tokenizer).lengths(column)), "long")


def token_lengths(documents: DataFrame, tokenizer: str, context: int = CONTEXT) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed a model's context."""
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(tokenizer)(F.col("text")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > context)


def run_token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return token_lengths(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer(TOKENIZER))
