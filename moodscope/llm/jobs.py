"""Ready-to-run jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from moodscope.llm.bpe import read_ranks, token_digests
from moodscope.llm.contamination import contaminated_documents
from moodscope.llm.embeddings import near_duplicate_vectors
from moodscope.llm.html import extracted_pages
from moodscope.llm.licenses import license_report
from moodscope.llm.minhash import near_duplicates
from moodscope.llm.passages import repeated_passages
from moodscope.llm.quality import quality_scores
from moodscope.llm.secrets import secret_report
from moodscope.llm.toxicity import toxicity_scores
from moodscope.llm.warc import archived_pages


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_ranks() -> bytes:
    """The rank file of the English vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return repeated_passages(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded."""
    return token_digests(_table(spark, tables_dir, "documents"), default_ranks())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return extracted_pages(_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores and spans of all documents."""
    return toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages, archived and read back."""
    return archived_pages(_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return contaminated_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_report(_table(spark, tables_dir, "documents"))
