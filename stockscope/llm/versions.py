"""Near-duplicate removal for documents that have already had lines removed.

Line deduplication leaves one of several near duplicates intact and strips the shared lines from the
others, which then no longer match it. A trimmed document is therefore also compared by its original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.llm.jaccard_join import with_components
from stockscope.llm.tables import filter_with_operator, release, stage

MIN_LOSS = 0.1


def drop_near_duplicates_of_any_version(
    documents: DataFrame, originals: DataFrame, min_loss: float = MIN_LOSS, **options
) -> DataFrame:
    """Drop near-duplicate documents, preserving the input columns.

    All documents are compared by text, as in ``with_components``. One that has lost at least the
    fraction ``min_loss`` of its bytes is also compared by its text in ``originals``. It is kept if it
    ranks first in the components of both versions, ordered by lowest loss and then by smallest id.

    A document has no original if its id is null, is duplicated in either table, or refers to a text
    that lacks some of its lines. Other edge cases are handled as in ``with_components``.
    """
    original_versions = stage(_original_versions(documents, originals, min_loss))
    losses = stage(original_versions.select("doc_id", "loss"))

    def cluster_versions(current: DataFrame) -> DataFrame:
        current = current.join(losses, "doc_id", "left").withColumn(
            "is_earlier", F.lit(False)
        )
        versions = current.unionByName(
            original_versions.withColumn("is_earlier", F.lit(True)), True
        )
        precedence = F.struct(
            F.zeroifnull("loss"), F.isnull("doc_id"), "doc_id", "is_earlier"
        )
        clustered = with_components(versions, precedence=precedence, **options)
        release(original_versions)
        duplicate_originals = clustered.filter(
            "is_earlier AND component_id IS DISTINCT FROM doc_id"
        )
        return clustered.join(
            stage(duplicate_originals.select("doc_id")), "doc_id", "left_anti"
        )

    return filter_with_operator(
        documents, cluster_versions, F.col("is_representative") & ~F.col("is_earlier")
    )


def _original_versions(
    documents: DataFrame, originals: DataFrame, min_loss: float
) -> DataFrame:
    """Return ``doc_id``, ``loss`` and original ``text`` of trimmed documents, detected by size."""

    def get_text_sizes(df: DataFrame, size_col: str) -> DataFrame:
        size = F.max(F.octet_length("text")).alias(size_col)
        stats = df.groupBy("doc_id").agg(size, F.count("*").alias("rows"))
        return stats.filter(F.col("rows") == 1).drop("rows")

    loss = (1 - F.try_divide("now", "before")).alias("loss")
    sizes = get_text_sizes(documents, "now").join(
        get_text_sizes(originals, "before"), "doc_id"
    )
    trimmed = stage(sizes.select("doc_id", loss).filter(F.col("loss") >= min_loss))
    current_texts = documents.select("doc_id", F.col("text").alias("left")).join(
        trimmed, "doc_id"
    )
    original_texts = originals.select("doc_id", "text").join(
        trimmed, "doc_id", "left_semi"
    )
    new_lines = F.array_except(F.split("left", "\n"), F.split("text", "\n"))
    return (
        current_texts.join(original_texts, "doc_id")
        .filter(F.size(new_lines) == 0)
        .drop("left")
    )
