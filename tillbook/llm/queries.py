"""Corpus processing jobs that run with production parameters on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.chat import format_conversations
from tillbook.llm.decontamination import report_contamination
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.near_duplicates import classify_near_duplicates
from tillbook.llm.packing import tokenize_and_chunk, pack_chunks
from tillbook.llm.passages import report_repeated_passages
from tillbook.llm.repetition import evaluate_repetition
from tillbook.llm.tokens import count_tokens
from tillbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report and remove each document's passages of 50 or more words that appear in earlier documents."""
    return report_repeated_passages(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the training quality filter."""
    return evaluate_repetition(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans used to compute the loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    docs = read_table(spark, data_dir, "documents")
    return report_contamination(docs, read_table(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its cluster of exact and near duplicates."""
    return classify_near_duplicates(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document, with their offsets and labels."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set reserved for model evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labeled documents, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed document chunks, with token ids replaced by a CRC32 checksum."""
    chunks = tokenize_and_chunk(docs, TOKENIZER, EOS_TOKEN_ID)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
