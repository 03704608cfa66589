"""Token counts through a digest cache.

The cache is a folder of Parquet tables, one per tokenizer (named by the digest of its
model), with the digest and the tokens of each text. A run digests the texts, encodes one
copy of each text that the cache lacks, appends the new counts, and joins every document
to its count. Later runs find them there.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.texts import map_texts, saved, texts_of
from sensorlake.session import checkpoint_root
from sensorlake.sources.files import read_if_present

CACHE = "content string, n_tokens long"


def count_tokens(docs: DataFrame, model_file: str, cache: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document under a SentencePiece model.

    ``cache`` is a folder that all executors reach; it is created if missing and
    appended to otherwise. A null text counts as an empty one. No begin or end
    token is counted, and nothing is cut off.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    shared = spark.sparkContext.broadcast(model)
    loaded: list[sentencepiece.SentencePieceProcessor] = []

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not loaded:
            loaded.append(sentencepiece.SentencePieceProcessor(model_proto=shared.value))
        sizes = [len(ids) for ids in loaded[0].encode(batch.column("text").to_pylist(), num_threads=1)]
        return pa.record_batch([batch.column("content"), pa.array(np.array(sizes, np.int64))],
                               ["content", "n_tokens"])

    keyed = texts_of(docs).withColumn("content", F.sha2("text", 256))
    known = f"{cache.rstrip('/')}/tokenizer={version}"
    missing = keyed.select("content", "text").join(read_if_present(spark, known, CACHE), "content", "left_anti")
    map_texts(missing.dropDuplicates(["content"]), encode, CACHE).write.mode("append").parquet(known)
    # Two runs at once may both add a text; its count is the same. The counts are saved before
    # they are joined, so that Spark can split a text that very many documents share.
    counts = saved(spark.read.schema(CACHE).parquet(known).groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return (keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
            .join(counts, "content").select("doc_id", "n_bytes", "n_tokens"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens.

    The cache outlasts the session where ``spark.checkpoint.dir`` names the shared folder.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
                           f"{shared.rstrip('/')}/token-counts")
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
