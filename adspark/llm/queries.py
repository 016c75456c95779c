"""The text operators applied to the tables of a data folder, each over whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.bpe import encode_texts
from adspark.llm.chat import format_chats
from adspark.llm.code_search import nearest_codes, sign_codes
from adspark.llm.contamination import benchmark_matches
from adspark.llm.near_duplicates import near_duplicates
from adspark.llm.page_text import page_text
from adspark.llm.personal_data import KINDS, personal_data
from adspark.llm.secret_scan import secrets
from adspark.llm.source_audit import source_divergence
from adspark.llm.token_archive import new_archive_folder, read_token_archive, write_token_archive
from adspark.llm.toxicity import Examples, fit_examples, score_toxicity
from adspark.llm.whitening import fit_whitening, whiten, whole_vectors
from adspark.llm.word_pieces import count_tokens
from adspark.sources.tables import read_table

#: A probability of toxicity from which a text counts as toxic.
TOXIC = 0.3


def vocabulary() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> F.Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.expr("coalesce(pmod(crc32(cast(cast(doc_id as string) as binary)), 4) = 2, false)")


def labelled_examples(docs: DataFrame, labels: DataFrame) -> Examples:
    """The toxicity model of the documents with labels that may be learnt from."""
    key = F.col("doc_id").alias("id")
    return fit_examples(docs.select(key, "text"), labels.where(~held_out()).select(key, "toxic"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of each document, to budget training data."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic, with its nearest labelled examples."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    examples = labelled_examples(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, examples).select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= TOXIC, 1).otherwise(0).alias("predicted"), "near_ids", "near_cosines"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: five-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the plain spans, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda spans: F.array_join(F.transform(spans, line), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(F.filter("spans", lambda s: ~s["disguised"])), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return page_text(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth vector, among all vectors."""
    codes = sign_codes(read_table(spark, data_dir, "embeddings"))
    return nearest_codes(codes, codes.where("vec_id % 20 = 0"))


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token IDs, each document ended by ID 0, to an archive and describes what it reads back."""
    folder = new_archive_folder(spark)
    files = write_token_archive(read_table(spark, data_dir, "documents"), vocabulary(), folder, end_id=0)
    return read_token_archive(files, folder).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations in a chat template, with roles repaired."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token IDs and of the text they decode to."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, vocabulary(), decoded_col="text").select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that each source uses most beyond the others."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the spans that fixed patterns find, and all spans."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda spans: F.array_join(F.transform(spans, line), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), count("random").alias("n_random"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their 16 leading components, each scaled to variance 1."""
    whole = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return whiten(whole, fit_whitening(whole))
