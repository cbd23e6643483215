"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.llm.decontamination import drop_contaminated
from stockscope.llm.line_dedup import drop_shared_lines
from stockscope.llm.quality import filter_by_quality, plan_cascade
from stockscope.llm.quality_columns import passes_default_rules
from stockscope.llm.queries import training_pieces
from stockscope.llm.stages import run_stages
from stockscope.llm.tables import filter_with_operator, read_table, spread
from stockscope.llm.versions import drop_near_duplicates_of_any_version


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule.

    Rows are evaluated independently, without truncation. Null and empty texts are dropped. Other
    columns pass through regardless of name, and empty input produces empty output.
    """
    return filter_by_quality(spread(docs), plan_cascade(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove widely shared lines, then drop modified documents that fail the quality rules.

    Unmodified documents are kept, null text becomes empty, and long texts are not truncated. Rows
    with the same ID (including null) count once toward a line's document frequency. ``n_chars`` is
    recomputed, other columns pass through regardless of name, and empty input produces empty output.
    """
    is_valid = (F.col("n_dropped") == 0) | passes_default_rules(F.col("text"))
    cleaned_df = filter_with_operator(docs, drop_shared_lines, is_valid)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% similarity of 5-word shingles, before or after line removal.

    Each group keeps its most complete document, with ties broken by smallest ID, nulls last.
    Duplicate rows collapse to one, but texts without words are always kept. Texts are compared
    without truncation. Other columns pass through regardless of name, and empty input produces
    empty output.
    """
    original_df = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates_of_any_version(
        spread(docs), original_df, shingle_words=5, threshold=0.8
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Rows are evaluated independently, without truncation. Null and empty texts are kept, and an
    empty benchmark drops nothing. Other columns pass through regardless of name, and empty input
    produces empty output.
    """
    return drop_contaminated(spread(docs), read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of up to 2048 tokens.

    Every row is packed regardless of ID. Null or empty text yields only the end token, and long
    texts are split into chunks. Other columns are ignored, and empty input produces empty output.
    """
    return training_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Reuse ``work_dir`` to resume an interrupted run."""
    return run_stages(spark, STAGES, sf_dir, work_dir)
