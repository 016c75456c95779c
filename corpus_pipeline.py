"""A corpus made ready for training: five stages over the documents of a data folder.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
``run`` writes each stage's result to Parquet and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.bpe import encode_texts
from adspark.llm.contamination import without_benchmark
from adspark.llm.near_duplicates import near_duplicates
from adspark.llm.personal_data import personal_data
from adspark.llm.queries import TOXIC, labelled_examples, vocabulary
from adspark.llm.toxicity import score_toxicity
from adspark.session import checkpoint_root
from adspark.sources.tables import read_table


def _new_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose text is probably toxic."""
    examples = labelled_examples(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, examples).where(F.col("score") < TOXIC).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, and all that have none; IDs may repeat or be null.

    Each row gets a key of its own, written first so that it stays the same.
    The row with the smallest key of its group is kept.
    """
    folder = _new_folder(spark)
    docs.withColumn("__key", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    keyed = spark.read.parquet(folder)
    kept = near_duplicates(keyed, "__key").where("__key = component_id").select("__key")
    return keyed.join(kept, "__key", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind, and counts the characters anew."""
    clean = personal_data(docs, redact=True)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turns each text into token IDs: little-endian unsigned 32-bit integers."""
    ids = encode_texts(docs.select("doc_id", "text"), vocabulary())
    return ids.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token IDs", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result stays in a new folder beside the session's checkpoints."""
    folder = _new_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
