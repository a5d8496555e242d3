"""Jobs that run the corpus operators with production settings on the ``<name>.parquet`` tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractweave.llm import (
    licenses,
    line_chunks,
    main_text,
    packing,
    pieces,
    quality,
    top_k,
    url_filter,
)
from tractweave.llm.credentials.forest import train_forest
from tractweave.llm.credentials.scan import redact_secrets
from tractweave.llm.credentials.starter import generate_synthetic_findings
from tractweave.llm.jaccard.join import find_near_duplicate_groups
from tractweave.llm.word_cache import tokenizer_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL_FILE = "piece_bpe_32k.model"

SITE_RULES = (
    url_filter.UrlRule.site("allow", "org", as_written=True),
    url_filter.UrlRule.site("block", "example.org", "/es/", as_written=True),
    url_filter.UrlRule.site("block", "example.org", "/en/1", as_written=True),
    url_filter.UrlRule.site("allow", "com", "/fr/", as_written=True),
    url_filter.UrlRule.site("block", "com", "/de/", as_written=True),
)

NEAREST_VECTORS_SQL = """
WITH components AS (
    SELECT vec_id, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS term FROM embeddings
), usable AS (
    SELECT vec_id FROM components GROUP BY vec_id HAVING bool_and(coalesce(isfinite(x), false))
), weights AS (
    SELECT vec_id, term, TRY_CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) AS weight
    FROM components JOIN usable USING (vec_id)
), scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, CAST(sum(q.weight * r.weight) AS BIGINT) AS score
    FROM weights q JOIN weights r ON q.term = r.term AND q.vec_id <> r.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY q.vec_id, r.vec_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank
    FROM scores
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    packed_df = packing.pack_documents(
        docs, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), END_OF_DOCUMENT
    )
    position_columns = ["sequence_id", "offset", "context_length", "step_id", "device"]
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *position_columns,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that appear earlier in the corpus from each document, and report what was removed."""
    return line_chunks.remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions. The three base phrases are reported even if a rule suppresses them."""
    scanned_df = licenses.scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    scanned_df = scanned_df.withColumn(
        "base", F.filter("detections", lambda detection: detection.kind == "base")
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.concat("base.label", "labels")).alias("labels"),
        "score",
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with secrets redacted, and all candidate findings as JSON."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    redacted_df = redact_secrets(docs, train_forest(generate_synthetic_findings(spark)))
    n_candidates = F.size("findings").cast("long").alias("n_candidates")
    return redacted_df.select(
        "doc_id",
        "text",
        n_candidates,
        "n_secrets",
        F.to_json("findings").alias("findings"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return hashes of each document's SentencePiece token ids, their source spans, and the decoded text."""
    model_path = tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded_df = pieces.encode_with_offsets(
        read_table(spark, data_dir, "documents"), model_path
    )
    encoded_df = encoded_df.select(
        "doc_id", "ids", F.xxhash64("starts", "ends").alias("spans_hash")
    )
    return pieces.decode(encoded_df, model_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "spans_hash",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on a sample of the pages with article markup."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = main_text.extract_main_text(
        pages_df, main_text.fit_weights(main_text.label_by_markup(pages_df))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors_df = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.search(
        vectors_df.filter(F.col("id") % query_every == 0), vectors_df, k
    ).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    ``rule`` is the matching site rule. URLs that match no site rule are checked against the blocklist.
    """
    classified_df = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES + url_filter.UNWANTED_URLS
    )
    site_rule = F.when(
        F.col("rule").isin([rule.name for rule in SITE_RULES]), F.col("rule")
    )
    return classified_df.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        F.col("rule").alias("reason"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and those calibrated for its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    evaluated_df = quality.apply_rules(
        docs, quality.calibrate_cutoffs(docs, read_table(spark, data_dir, "labels"))
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = _join_sorted_distinct(F.col("failed_rules")).alias("failed_rules")
    return evaluated_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% Jaccard similarity over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def _join_sorted_distinct(names: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(names)), ",")
