"""From raw documents to token ids: the stages of corpus preparation, each written before the next.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that
the stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.decontamination import remove_contaminated
from pitlane.llm.jobs import read_model
from pitlane.llm.line_templates import MIN_COPIES, drop_recurring_lines
from pitlane.llm.quality import MIN_WORDS, keep_good_documents
from pitlane.llm.sentencepiece_fst import tokenized
from pitlane.llm.simhash import keep_one_of_each_group
from pitlane.session import fresh_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail a rule of the standard policy."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, or that repeat a template found in many documents.

    A near copy loses most of its lines here. If what is left of a document
    has too few words to pass the quality rules, it goes as well.
    """
    left = drop_recurring_lines(docs, min_copies=MIN_COPIES, open_words=False, min_words=MIN_WORDS)
    return left.withColumn("n_chars", F.char_length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that repeat benchmark items."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts."""
    return tokenized(docs, read_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
