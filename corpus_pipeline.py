"""From raw documents to token ids for training, in five stages.

Toxic documents go, one document of each near-duplicate group stays, secrets are
masked, sources are mixed to their target weights, and texts are encoded as
SentencePiece ids. Each stage is written as Parquet and read again by the next.

Rows that share a doc_id count as one document. Rows without one can't be judged:
they pass the first stages as they are and have no place in the mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.mixing import mix_documents
from sensorlake.llm.near_duplicates import find_near_duplicates
from sensorlake.llm.pieces import encode_documents, read_pieces
from sensorlake.llm.secrets import redact_secrets
from sensorlake.llm.toxicity import TOXIC_FROM, score_toxicity
from sensorlake.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score is below the limit from which they count as toxic."""
    scored = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scored.where(F.col("score") >= TOXIC_FROM), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return docs.join(find_near_duplicates(docs).where("doc_id > component_id"), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    masked = redact_secrets(docs, keep=others).withColumn("n_chars", F.length("text").cast("long"))
    return masked.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix. A document stands where its first word does,
    as often as the mix takes it; one without words has no place in the mix."""
    _, mix = mix_documents(docs)
    # Whole rows in one column, so that no column of theirs can clash with the slot.
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(mix.where("begin = 0").select("doc_id", "slot"), "doc_id").orderBy("slot", "doc_id").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return encode_documents(docs, read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result is the last stage's."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
