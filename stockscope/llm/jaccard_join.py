"""Cluster near duplicates using an exact Jaccard similarity join on word shingles.

Candidates must share a prefix shingle under each of several global orderings. The first ordering
filters the whole corpus and groups the remaining candidates into neighbourhoods. If a neighbourhood
fits in one task, that task applies the filters of all orderings to each pair and verifies the pairs
that pass. For larger ones, signatures are first computed under all orderings and the filters are
intersected across the cluster; only the texts that pass are sent to tasks.

Candidate pairs are never materialised as rows. Tasks emit only edges that merge components, so a
million duplicates produce a million edges. A neighbourhood that is still too large is joined in two
rounds: first within random blocks, which connects most of it, and then the rest against every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.llm.batches import (
    map_rows,
    batch_by_size,
    broadcast_with_code,
    batch_groups,
    with_text_columns,
)
from stockscope.llm.components import connected_components, relabel
from stockscope.llm.neighbourhoods import (
    SIGNATURE_SCHEMA,
    may_link,
    assign_neighbourhoods,
)
from stockscope.llm.shingles import SLOT_BITS, PrefixFilter, shingle_sets, slots
from stockscope.llm.tables import (
    filter_with_operator,
    stage_with_row_ids,
    release,
    sifted,
    stage,
    stage_and_count,
    to_utf8,
    working_tables,
)
from stockscope.operators.skew import null_safe_join, task_count

BLOCK_DOCUMENTS = 512

# A document uses one unit of block capacity per this many shingles.
_SHINGLES_PER_PLACE = 512
_COUNTED_BYTES = 4 * 2**20
_COMMON_FROM = 3
_COUNTS = pa.schema({"slot": pa.int32(), "holders": pa.int64()})
_EDGES = pa.schema({"left": pa.int64(), "right": pa.int64()})


def with_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_documents: int = BLOCK_DOCUMENTS,
    precedence: Column | None = None,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``component_size`` and ``is_representative``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingles are its
    distinct runs of ``shingle_words`` words, or one shingle of all its words if it has fewer. Two
    documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and exactly one row with that id is the
    representative. If ``precedence`` is given, only rows with its lowest value are eligible for both.

    Null texts and texts without words have no shingles and match nothing. Rows are matched on text
    alone, regardless of id; ``component_id`` is null only if no other id is eligible. Shingles are
    compared by length and a 57-bit hash. ``orders`` and ``block_documents`` affect only
    performance.
    """
    if not (
        0 < threshold <= 1
        and 0 < orders < 64
        and min(shingle_words, block_documents) > 0
    ):
        raise ValueError(
            "the threshold must lie in (0, 1], orders below 64, and all be positive"
        )
    ratio = Fraction(str(threshold))
    inputs = documents.drop(
        "n_shingles", "component_id", "component_size", "is_representative"
    )
    priority = F.lit(0) if precedence is None else precedence
    rows = inputs.select(F.struct("*").alias("document"), priority.alias("standing"))
    log_freqs = _commonness(rows.select(to_utf8("document.text")), shingle_words)
    prefilter = broadcast_with_code(
        documents.sparkSession, PrefixFilter(ratio, 1, log_freqs)
    )
    signatures = _with_signatures(rows, "document.text", shingle_words, prefilter)
    nodes = stage_with_row_ids(
        signatures.withColumn("text_hash", F.xxhash64("document.text")), "node"
    )

    with working_tables() as keep:
        texts = nodes.select("node", "document.text")
        assignments = _with_block_counts(
            assign_neighbourhoods(nodes, orders=1), block_documents
        )
        assignments, n_oversized = stage_and_count(assignments, _is_multi_block())
        if n_oversized:
            member_texts = stage(
                _group_member_texts(assignments.filter(_is_multi_block()), texts)
            )
            log_freqs = np.maximum(
                log_freqs, _commonness(member_texts.select(to_utf8()), shingle_words)
            )
        prefixes = broadcast_with_code(
            documents.sparkSession, PrefixFilter(ratio, orders, log_freqs)
        )
        if n_oversized:
            signatures = stage(
                _with_signatures(member_texts, "text", shingle_words, prefixes).drop(
                    "text"
                )
            )
            refined = _with_block_counts(
                assign_neighbourhoods(signatures, orders), block_documents
            )
            refined = refined.withColumn("home", -1 - F.col("home"))
            assignments = assignments.filter(~_is_multi_block()).unionByName(refined)
            assignments, n_oversized = stage_and_count(assignments, _is_multi_block())
            release(member_texts, signatures)
        assignments = _with_texts(
            assignments, texts.select("node", to_utf8().alias("content"))
        )
        connect = partial(_connect, width=shingle_words, prefixes=prefixes)
        if n_oversized:
            components = _join_in_two_rounds(
                stage(assignments), connect, block_documents
            )
        else:
            components = connect(_assign_tiles(assignments))
        return _describe(nodes, keep(stage(components)))


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one document per component of ``with_components``, preserving the input columns."""
    return filter_with_operator(
        documents, partial(with_components, **options), F.col("is_representative")
    )


def _commonness(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size lookup table of log frequencies for the most frequent shingles.

    All texts are counted in batches of a few megabytes, and the counts of shingles that recur within
    a batch are summed. The table only determines the orderings, which don't affect the result.
    """

    def count_shingles(rows: Iterator[tuple]) -> Iterator:
        for batch in batch_by_size((content for (content,) in rows), _COUNTED_BYTES):
            sets = [
                hashes
                for chunk in batch_by_size(set(batch))
                for hashes in shingle_sets(chunk, width)
            ]
            shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
            yield slots(shingles[doc_freqs >= _COMMON_FROM]), doc_freqs[
                doc_freqs >= _COMMON_FROM
            ]

    totals = (
        map_rows(texts, _COUNTS, count_shingles)
        .groupBy("slot")
        .sum("holders")
        .toArrow()
    )
    counts = np.zeros(2**SLOT_BITS, np.float32)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.where(counts > np.quantile(counts, 0.9), np.frexp(counts)[1], 0).astype(
        np.uint8
    )


def _with_signatures(
    rows: DataFrame, text: str, width: int, prefixes: Broadcast
) -> DataFrame:
    def compute_signatures(texts: list[bytes]) -> Iterator:
        return zip(*map(prefixes.value.signature, shingle_sets(texts, width)))

    return with_text_columns(rows, SIGNATURE_SCHEMA, compute_signatures, text)


def _with_block_counts(assignments: DataFrame, block_documents: int) -> DataFrame:
    """Keep assignments that may yield an edge, adding ``load`` and the neighbourhood's ``blocks``."""
    capacity_units = F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_PLACE)
    # Cap the load so that a block fits a few documents, however long they are.
    load = (
        F.least(capacity_units, F.lit(max(1, block_documents // 4)))
        .cast("long")
        .alias("load")
    )
    assignments = stage(assignments.select("home", "node", "leads", load))
    n_blocks = F.ceil(F.sum("load") / block_documents).alias("blocks")
    sizes = assignments.groupBy("home").agg(n_blocks, may_link()).filter("may_link")
    return null_safe_join(assignments, sizes, ["home"])


def _is_multi_block() -> Column:
    return F.col("blocks") > 1


def _with_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each assignment to its node's text, filtering out unused texts before the shuffle.

    Both sides grow with the corpus, so neither is broadcast.
    """
    return assignments.join(sifted(texts, assignments, "node").hint("merge"), "node")


def _group_member_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each member's text once, co-located with a block of its largest neighbourhood.

    Pages that share a template may be so scattered that no batch contains several. Co-locating them
    lets their common shingles be counted, so that the final orderings rank those last.
    """
    largest_aggs = F.max_by("home", "blocks").alias("home"), F.max("blocks").alias(
        "blocks"
    )
    members = _with_texts(stage(assignments.groupBy("node").agg(*largest_aggs)), texts)
    partitioned = members.repartition(
        task_count(texts), "home", F.pmod(F.xxhash64("node"), "blocks")
    )
    return partitioned.sortWithinPartitions("home").select("node", "text")


def _connect(tiled: DataFrame, width: int, prefixes: Broadcast) -> DataFrame:
    """Run the similarity join within each ``home`` and ``tile``, and merge linked components."""

    def find_edges(rows: Iterator[tuple]) -> Iterator:
        for tiles in batch_groups(rows, key_columns=2):
            sets = iter(shingle_sets([row[3] for tile in tiles for row in tile], width))
            edges = []
            for tile in tiles:
                components = [row[2] for row in tile]
                edges += prefixes.value.links(list(islice(sets, len(tile))), components)
            yield zip(*edges)

    tiled = tiled.select("home", "tile", "component", "content")
    partitioned = tiled.repartition(task_count(tiled), "home", "tile")
    return connected_components(
        map_rows(partitioned.sortWithinPartitions("home", "tile"), _EDGES, find_edges)
    )


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Assign each row to two random blocks, so duplicates connect all blocks of a neighbourhood."""
    block_ids = (
        F.pmod(F.xxhash64("home", "node", F.lit(salt)), F.col("blocks"))
        for salt in (0, 1)
    )
    tile = F.explode(F.array_distinct(F.array(*block_ids)))
    return assignments.withColumn("component", F.col("node")).withColumn("tile", tile)


def _join_in_two_rounds(
    assignments: DataFrame,
    connect: Callable[[DataFrame], DataFrame],
    block_documents: int,
) -> DataFrame:
    """Return ``node`` and ``component`` for every document that is linked to another."""

    def count_blocks(load: Column) -> Column:
        return F.ceil(load / block_documents)

    components = connect(_assign_tiles(assignments))
    oversized = assignments.filter(_is_multi_block()).withColumn(
        "component", F.col("node")
    )
    oversized = relabel(oversized, "component", components)
    # Deduplicate identical texts that are already connected; one representative is enough.
    text_groups = oversized.groupBy("home", "component", "load", "leads", "content")
    merged = connect(
        _remaining_tiles(
            stage(text_groups.agg(F.min("node").alias("node"))), count_blocks
        )
    )
    newly_linked = null_safe_join(
        merged, components.select("node"), ["node"], "left_anti"
    )
    return stage(relabel(components, "component", merged).unionByName(newly_linked))


def _remaining_tiles(
    assignments: DataFrame, count_blocks: Callable[[Column], Column]
) -> DataFrame:
    """Assign rows to tiles so that every pair that could still merge components shares a tile.

    Such a pair has a member outside its neighbourhood's largest component, and a member with
    ``leads`` set. The smaller of these two groups in each neighbourhood is the probe side: each
    probe block is paired with every other block.
    """
    leader_load = F.sum(F.when(F.col("leads"), F.col("load")).otherwise(0))
    neighbourhood_stats = (
        assignments.groupBy("home", "component")
        .agg(F.sum("load").alias("load"), leader_load.alias("leading"))
        .groupBy("home")
        .agg(
            F.max(F.struct("load", "component"))["component"].alias("largest"),
            F.sum("load").alias("total"),
            F.sum("leading").alias("leading"),
            (F.sum("load") - F.max("load")).alias("outside"),
        )
        .filter(F.col("outside") > 0)
    )
    probe_load = F.least("outside", "leading")
    n_probe_blocks = count_blocks(probe_load)
    n_other_blocks = count_blocks(F.col("total") - probe_load)
    outside_is_smaller = F.col("outside") <= F.col("leading")
    is_probe = F.when(
        outside_is_smaller, F.col("component") != F.col("largest")
    ).otherwise(F.col("leads"))

    row_hash = F.xxhash64("home", "node")
    block = F.when(is_probe, F.pmod(row_hash, n_probe_blocks))
    block = block.otherwise(n_probe_blocks + F.pmod(row_hash, n_other_blocks))
    n_partners = F.when(is_probe, n_probe_blocks + n_other_blocks).otherwise(
        n_probe_blocks
    )
    return (
        null_safe_join(assignments, neighbourhood_stats, ["home"])
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .filter(F.col("partner") != F.col("block"))
        .withColumn(
            "tile", F.least("block", "partner") * 2**32 + F.greatest("block", "partner")
        )
    )


def _describe(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the documents with their component id, component size and representative flag."""
    doc_id = F.col("document.doc_id")
    precedence = F.struct(
        "standing", doc_id.isNull().alias("unnamed"), doc_id, "text_hash", "node"
    )
    linked = components.join(
        nodes.select("node", precedence.alias("precedence")), "node"
    )
    component_stats = linked.groupBy("component").agg(
        F.min("precedence").alias("first"), F.count("*").alias("size")
    )
    return nodes.join(
        null_safe_join(components, component_stats, ["component"]), "node", "left"
    ).select(
        "document.*",
        "n_shingles",
        F.coalesce("first.doc_id", doc_id).alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (F.coalesce("first.node", "node") == F.col("node")).alias("is_representative"),
    )
