"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns, including extra ones.
Empty input produces empty output. See each operator's docstring for how it handles null ids, ties and duplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jobs import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_corpus_table,
    get_tokenizer_path,
)
from starloom.llm.line_dedup import drop_shared_lines
from starloom.llm.packing import pack_documents
from starloom.llm.quality import drop_low_quality
from starloom.llm.simhash import drop_near_duplicates
from starloom.session import build_session
from starloom.sources.scratch import resolve_output_folder, temporary_tables
from starloom.sources.store import TableStore, changing


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or per-language thresholds, including null and empty ones."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents. Rows are kept even if their text becomes empty."""
    return drop_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Texts without words form one group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Texts with no words never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of each document chunk. An empty text yields one token."""
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage commits a Parquet table to ``output`` (default: a new subdirectory of the shared directory),
    which the next stage reads. To resume an interrupted run, pass the same ``output``.
    """
    output_dir = resolve_output_folder(spark, "corpus", output)
    docs = read_corpus_table(spark, sf_dir)
    for name, apply_stage in STAGES:
        if name not in TableStore(spark, output_dir).names:
            with temporary_tables(spark), changing(spark, output_dir) as transaction:
                transaction.replace(name, apply_stage(spark, docs, sf_dir))
        docs = TableStore(spark, output_dir).read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the table of each stage")
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    options = parser.parse_args()
    spark = build_session(options.master)
    run(spark, options.data_dir, options.output)
    for name, _ in STAGES:
        print(
            f"{name:16} {TableStore(spark, options.output).read(name).count():>15,} rows"
        )


if __name__ == "__main__":
    main()
