"""Clean a corpus of documents for training a language model, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps.  ``run`` writes every stage's result to the shared folder and reads it
back as the next one's input, so a lost executor costs one stage at most.

Documents with a null or empty text pass all stages unchanged: nothing in them is toxic,
copied or secret.  Columns that no stage uses are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.bpe import encode_documents
from moodscope.llm.contamination import without_contaminated
from moodscope.llm.jobs import default_ranks
from moodscope.llm.minhash import without_near_duplicates
from moodscope.llm.secrets import without_secrets
from moodscope.llm.staging import Staging
from moodscope.llm.toxicity import TOXIC_FROM, toxicity, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.7 or more; null and empty texts stay."""
    model = toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; null and empty texts stay."""
    return without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a placeholder and bring the character counts, if there are any, up to date; null stays null."""
    masked = docs.withColumn("text", without_secrets(F.col("text")))
    kind = dict(docs.dtypes).get("n_chars")
    return masked.withColumn("n_chars", F.length("text").cast(kind)) if kind else masked


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return encode_documents(docs, default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, tables_dir))
    return docs
