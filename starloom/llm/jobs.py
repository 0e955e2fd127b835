"""Predefined jobs that each apply one operator to a directory of tables and return per-row results.

Texts and token ids are reported as digests, so that two runs can be compared without storing a second corpus.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from starloom.llm.columns import text_or_empty
from starloom.llm.decontamination import find_contamination
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.packing import chunk_documents, pack_pieces
from starloom.llm.quality import evaluate_quality
from starloom.llm.secret_scan import SECRET_KINDS, scan_secrets
from starloom.llm.simhash import group_near_duplicates
from starloom.llm.substring_dedup import dedup_substrings
from starloom.llm.token_counts import count_tokens, load_vocabulary
from starloom.llm.url_filters import evaluate_urls, build_rule_table
from starloom.sources.folders import join_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
WORD_PIECE_TOKENIZER = "piece_bpe_32k.model"

# The crawl policy, as host and path prefix.
URL_ALLOWLIST = ("org/", "com/fr/")
URL_BLOCKLIST = ("example.org/es/", "example.org/en/1", "com/de/")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    chunks = chunk_documents(
        _read_texts(spark, data_dir),
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines removed from each document because they occur in at least three documents."""
    deduplicated = dedup_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the base rules and the thresholds calibrated for its language."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules, "risk_bound"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, word pieces and unknown words in each document."""
    vocabulary = load_vocabulary(
        get_tokenizer_path(WORD_PIECE_TOKENIZER, tokenizer_dir)
    )
    return count_tokens(_read_texts(spark, data_dir), vocabulary).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the first document of its group of near duplicates."""
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return group_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Report whether the crawl policy allows each page, by its own URL or through an alias."""
    evaluated = evaluate_urls(
        read_corpus_table(spark, data_dir, "pages"),
        build_rule_table(spark, URL_ALLOWLIST, URL_BLOCKLIST),
        redirects,
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with the benchmark, and which items they match."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct(col("matches.item_id").cast("array<string>")))
    digest = sha2(array_join(item_ids, ","), 256).alias("items_sha256")
    n_items = size(item_ids).cast("long").alias("n_items")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "longest_match"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document in passages of 50 or more words that occur in an earlier document."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return dedup_substrings(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the strong matches."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*names))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strong_kinds = [kind.name for kind in SECRET_KINDS if kind.strong]
    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
