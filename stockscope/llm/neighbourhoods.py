"""Find near-duplicate candidates from signatures alone and group them into neighbourhoods.

A signature is a document's prefix under each of several orderings. The first ``lead`` keys of a
prefix form its probe prefix. Both are extended by ``slack`` keys, so under every ordering a
document's probe prefix shares more than ``slack`` keys with the prefix of any similar document of
equal or greater size.

The smaller document can therefore skip any ``slack`` keys and probe with the rest. It skips those
with the highest document frequency. A page whose unique content fills its unextended probe prefix
then never probes with template boilerplate, and common passages generate no candidates.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.llm.tables import stage
from stockscope.operators.skew import null_safe_join

# least_size and least_slack are the size and slack of the smallest set that could be similar.
_SIZE_COLUMNS = ("n_shingles", "slack", "least_size", "least_slack")
SIGNATURE_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_SIZE_COLUMNS, "lead"], pa.int64()),
        "keys": pa.list_(pa.int64()),
    }
)


def assign_neighbourhoods(signatures: DataFrame, orders: int) -> DataFrame:
    """Return one row per assignment of a document (``node``) to a neighbourhood (``home``).

    Any two similar documents share a neighbourhood in which the smaller one has ``leads`` set.
    ``leads`` requires a probe key under every ordering, and ``follows`` requires a key probed by
    another document under every ordering. Neighbourhoods come from the first ordering's keys.
    """
    shared_keys = stage(_shared_keys(signatures, orders))
    size = F.col("n_shingles")
    is_probe = F.col("probes")
    # Pick one probing document's label by hash, so a duplicate group's keys share a neighbourhood.
    probe_stats = shared_keys.filter(is_probe).groupBy("key")
    probe_stats = probe_stats.agg(
        F.count("*").alias("probers"),
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.min_by("label", F.xxhash64("node")).alias("home"),
    )
    size_in_range = (size >= F.col("smallest")) & (
        F.col("least_size") <= F.col("largest")
    )
    is_probed = (F.col("probers") > is_probe.cast("int")) & size_in_range

    def holds_in_all_orderings(condition: Column) -> Column:
        bitmask = F.bit_or(F.when(condition, F.expr("shiftleft(1L, ordering)")))
        return (
            condition
            if orders == 1
            else condition & (bitmask.over(_document_window()) == 2**orders - 1)
        )

    return (
        null_safe_join(shared_keys, probe_stats, ["key"])
        .filter(is_probe | is_probed)
        .withColumns(
            {
                "leads": holds_in_all_orderings(is_probe),
                "follows": holds_in_all_orderings(is_probed),
            }
        )
        .filter((F.col("ordering") == 0) & (F.col("leads") | F.col("follows")))
        .groupBy("node", "n_shingles", "home")
        .agg(F.bool_or("leads").alias("leads"))
    )


def may_link() -> Column:
    """Return an aggregate that is true if a group has multiple rows and any has ``leads`` set."""
    return ((F.count("*") > 1) & F.bool_or("leads")).alias("may_link")


def _document_window(*extra_cols: str):
    return Window.partitionBy("node", *extra_cols)


def _shared_keys(signatures: DataFrame, orders: int) -> DataFrame:
    """Return the shared keys of documents that share enough to match; ``probes`` flags probe keys.

    A document's ``label`` is the smallest ``node`` that contains any of its probe keys.
    """
    postings = signatures.select(
        "node",
        "lead",
        (F.size("keys") / orders).cast("int").alias("length"),
        F.posexplode("keys").alias("place", "key"),
    ).select(
        "node",
        "key",
        (F.col("place") / F.col("length")).cast("int").alias("ordering"),
        (F.col("place") % F.col("length") < F.col("lead")).alias("leads"),
    )
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("node").alias("first"), may_link()
    )
    # The count and the join each shuffle all postings. Staging frees the first shuffle before the second.
    key_stats = stage(key_stats.filter("may_link").drop("may_link"))
    ordering_window = _document_window("ordering")
    frequency_window = ordering_window.orderBy(
        F.desc("leads"), F.desc("holders"), F.desc("key")
    )
    is_probe = F.col("leads") & (F.row_number().over(frequency_window) > F.col("slack"))
    return (
        null_safe_join(postings, key_stats, ["key"])
        .join(signatures.select("node", *_SIZE_COLUMNS), "node")
        .withColumns({"probes": is_probe, "in_all": F.count("*").over(ordering_window)})
        .filter(F.col("in_all") > F.col("least_slack"))
        .withColumn(
            "label",
            F.min(F.when(F.col("probes"), F.col("first"))).over(ordering_window),
        )
        .select(
            "node", "n_shingles", "least_size", "ordering", "key", "probes", "label"
        )
    )
