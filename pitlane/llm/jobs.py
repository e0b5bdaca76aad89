"""Ready-made jobs that need a tokenizer model from the folder named by TOKENIZER_DIR."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitlane.llm.sentencepiece_fst import tokenized

MODEL_FILE = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the 32,000-piece model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return tokenized(docs, read_model())
