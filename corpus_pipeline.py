"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but the
last preserve their input columns, including extra ones, and update ``n_chars`` when the text changes.
Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractweave.execution import stage
from tractweave.llm import quality
from tractweave.llm.columns import unpack_struct
from tractweave.llm.credentials.forest import train_forest
from tractweave.llm.credentials.scan import redact_secrets
from tractweave.llm.credentials.starter import generate_synthetic_findings
from tractweave.llm.jaccard.join import drop_near_duplicates
from tractweave.llm.jobs import BYTE_BPE_FILE, END_OF_DOCUMENT, read_table
from tractweave.llm.line_chunks import remove_repeated_chunks
from tractweave.llm.packing import pack_documents
from tractweave.llm.word_cache import tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, calibrated on ``labels``. Null and empty texts are dropped."""
    cutoffs = quality.calibrate_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return _restore_passthrough_columns(
        quality.apply_rules(_pack_passthrough_columns(docs, "lang"), cutoffs).filter(
            "kept"
        ),
        docs,
        F.lit(False),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that appear earlier in the corpus, dropping documents that become blank as a result."""
    deduplicated_df = remove_repeated_chunks(_pack_passthrough_columns(docs, "doc_id"))
    text_changed = F.col("n_removed_lines") > 0
    return _restore_passthrough_columns(
        deduplicated_df.filter(~text_changed | F.col("text").rlike(r"\S")),
        docs,
        text_changed,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words never match."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every text. No rows are dropped."""
    redacted_df = redact_secrets(
        _pack_passthrough_columns(docs, "source"),
        train_forest(generate_synthetic_findings(spark)),
    )
    return _restore_passthrough_columns(redacted_df, docs, F.col("n_secrets") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's segments with their token ids and positions in the training sequences."""
    segments_df = pack_documents(docs, tokenizer_path(BYTE_BPE_FILE), END_OF_DOCUMENT)
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _pack_passthrough_columns(docs: DataFrame, required_col: str) -> DataFrame:
    """Select an operator's input columns and pack all but ``text`` into a struct so they cannot be overwritten."""
    return docs.select(
        "text", required_col, F.struct("*").dropFields("text").alias("others")
    )


def _restore_passthrough_columns(
    result_df: DataFrame, docs: DataFrame, text_changed: Column
) -> DataFrame:
    passthrough = F.col("others")
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(text_changed, F.length("text")).otherwise(
            passthrough["n_chars"]
        )
    return result_df.select(unpack_struct(passthrough, docs.columns, updates))
