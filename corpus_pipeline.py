"""Prepare a corpus for training: drop junk, toxic texts and near copies, mask secrets, and pack what is left."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from farelight.config import shared_folder
from farelight.llm.packing import pack
from farelight.llm.quality import keep_good
from farelight.llm.secrets import mask_secrets
from farelight.llm.simhash import keep_one_each
from farelight.llm.texts import read_documents
from farelight.llm.toxicity import drop_toxic, read_labels


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and their language's perplexity band."""
    return keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, judged by what the folder's labels teach."""
    return drop_toxic(docs, read_labels(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_each(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their secrets masked."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids, in training sequences of 2,048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality rules", quality_rules), ("toxicity", toxicity), ("near dedup", near_dedup),
          ("secret scan", secret_scan), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents; each stage's result is written to the shared folder and read again."""
    folder = f"{shared_folder(spark)}/farelight/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
