"""Remove boilerplate lines shared by many documents, such as menus and footers, in pure Spark SQL."""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.llm.tables import digest, nest_columns, filter_with_operator, stage
from stockscope.operators.skew import null_safe_join

_WHITESPACE = " \t\n\v\f\r"
# Rows with the same doc_id can have different texts; the hash keeps their line positions separate.
_ROW_KEY = ("doc_id", "text_hash")


def drop_shared_lines(
    documents: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A normalised line of at least
    ``min_chars`` code points that appears in at least ``min_documents`` documents is removed from
    all of them except the one with the largest ``doc_id``.

    A null or empty text counts as one empty line and is returned as an empty string, as is a text
    whose lines are all removed. Rows with the same ``doc_id`` count as one document but remain
    separate rows. A null ``doc_id`` counts as one more id, smaller than all others.

    Lines are shuffled only as hashes; texts are shuffled once, to join with the positions to drop.
    """
    text = F.coalesce("document.text", F.lit(""))
    rows = nest_columns(documents, "n_lines", "n_dropped").select(
        "document", "document.doc_id", F.xxhash64(text).alias("text_hash")
    )
    lines = stage(
        rows.select(
            *_ROW_KEY, F.posexplode(F.split(text, "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
        .filter(F.length(F.substring("line", 1, min_chars)) >= min_chars)
        .select(*_ROW_KEY, "position", digest(_lower_ascii(F.col("line"))).alias("key"))
    )
    shared_keys = (
        lines.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
        .filter(F.col("holders") >= min_documents)
    )
    lines_to_drop = (
        null_safe_join(lines, shared_keys, ["key"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*_ROW_KEY)
        .agg(F.collect_set("position").alias("lost"))
    )

    dropped_positions = F.coalesce("lost", F.array())
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_positions
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    result = F.struct(
        F.when(F.size(dropped_positions) == 0, text)
        .otherwise(cleaned_text)
        .alias("remains"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
    )
    # The inline generator blocks predicate pushdown, which would re-split the text for every line.
    return (
        null_safe_join(rows, lines_to_drop, _ROW_KEY, "left")
        .withColumn("lines", F.split(text, "\n"))
        .select("document", F.inline(F.array(result)))
        .withColumn("document", F.col("document").withField("text", F.col("remains")))
        .select("document.*", "n_lines", "n_dropped")
    )


def deduplicate_lines(documents: DataFrame, **options) -> DataFrame:
    """Apply ``drop_shared_lines`` and drop documents with no lines left, adding no columns."""
    drop_lines = partial(drop_shared_lines, **options)
    return filter_with_operator(
        documents, drop_lines, F.col("n_dropped") < F.col("n_lines")
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
