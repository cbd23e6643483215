"""Corpus jobs: each applies one operator, as used in production, to a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``benchmark`` (``item_id``,
``text``), ``labels`` (``doc_id``, ``toxic``) and ``conversations`` (``conv_id``, ``turn``,
``role``, ``text``). The jobs output digests instead of full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.llm.collocations import top_collocations_per_language, mine_collocations
from stockscope.llm.conversation_trie import build_trie, describe_nodes, number_turns
from stockscope.llm.decontamination import with_contamination
from stockscope.llm.jaccard_join import with_components
from stockscope.llm.line_dedup import drop_shared_lines
from stockscope.llm.packing import pack_documents
from stockscope.llm.pii import train_tagger, with_pii_spans
from stockscope.llm.pii_examples import generate_synthetic_examples
from stockscope.llm.pii_patterns import PATTERN_KINDS
from stockscope.llm.quality import plan_cascade, with_verdicts
from stockscope.llm.repeats import remove_repeats
from stockscope.llm.revisits import describe_revisits, resolve_revisits
from stockscope.llm.sharding import shuffle_into_shards
from stockscope.llm.tables import read_table, spread
from stockscope.llm.token_counts import count_tokens
from stockscope.llm.toxicity import score_toxicity
from stockscope.llm.warc_files import read_archives
from stockscope.llm.word_encoder import tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 16


def revisit_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each WARC revisit record and return its outcome, headers and page digest."""
    return describe_revisits(resolve_revisits(read_archives(spark, data_dir)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarize the result per document."""
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over 512 tokens."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_splices")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding a 20% holdout set from the training labels."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(
        _read_documents(spark, data_dir, "lang"), train_labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 13-grams, and which items match.

    The ``longest_*`` columns describe the longest match (the first one on ties): its length in
    words, its word offset in the document, the matching benchmark item and its word offset in
    that item.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = with_contamination(_read_documents(spark, data_dir), benchmark)
    item_ids = F.sort_array(F.array_distinct("matches.item_id"))
    max_words = F.array_max("matches.n_words")
    longest = F.get(
        "matches", F.array_position("matches.n_words", max_words).cast("int") - 1
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        *(
            longest[f].alias(f"longest_{f}")
            for f in ("n_words", "start", "item_id", "item_start")
        ),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed training sequences of up to 2048 tokens."""
    return training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents for training and return each chunk's position, token IDs and checksum."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(documents, tokenizer, END_OF_DOCUMENT).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "window", "step_id", "rank", "ids"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    components = with_components(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents and summarize each document."""
    deduplicated = drop_shared_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text_digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_digest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of pattern matches, plus all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(regex_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    tagger = train_tagger(
        generate_synthetic_examples(read_table(spark, data_dir, "documents"))
    )
    regex_spans = F.filter("spans", lambda span: span["by_pattern"])
    return with_pii_spans(_read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans(regex_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    cascade = plan_cascade(read_table(spark, data_dir, "documents"))
    n_words = F.col("n_words")
    return with_verdicts(
        _read_documents(spark, data_dir), cascade, metric_names
    ).select(
        "doc_id",
        *metric_names,
        ((n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)).alias(
            "base_failed"
        ),
        F.col("rejected_by").isNull().alias("kept"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language with 2-5 words and at least 100 occurrences."""
    candidates = mine_collocations(
        _read_documents(spark, data_dir, "lang"), min_count=100, max_words=5
    )
    return top_collocations_per_language(candidates, 2000)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its frequency and the savings from sharing it."""
    return describe_nodes(
        build_trie(number_turns(read_table(spark, data_dir, "conversations")))
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 16 shards of equal row count."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    content = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(documents, SHARDS).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *more_columns)
    )
