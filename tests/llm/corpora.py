"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "content",
        "row",
        "node",
        "key",
        "keys",
        "line",
        "lines",
        "lost",
        "position",
    ),
    *(
        "home",
        "start",
        "end",
        "plan",
        "component",
        "size",
        "first",
        "text_hash",
        "col",
        "a.b c",
    ),
)


def generate_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate mostly unique random words, on a single line unless ``words_per_line`` is set."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo wi zu bré dü fan gor hel jus".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    step = words_per_line or num_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Build rows with nulls, empty and very long texts, duplicate rows and IDs, and special characters."""
    shared_text = generate_text(1, 90, 9)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f\n"),
        (4, "word"),
        (5, shared_text),
        (5, shared_text),
        (5, generate_text(2, 50, 7)),
        (None, shared_text),
        (None, generate_text(3, 40)),
        (None, None),
        (-7, shared_text.upper()),
        (2**62, "\n" + shared_text + "\n"),
        (8, generate_text(4, long_words, 11) + "\n" + shared_text),
        (9, "a" * 5_000),
        (10, "ab " * 1_500),
        (11, "İstanbul ΣΊΣΥΦΟΣ é   　   \x00 \x1c \x85 😀😀 漢字、かな。" * 12),
        (12, "it's <|endoftext|> they'll  <|startoftext|>x \r\n\r\n 12.5, 1,000!?  "),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(rows, f"{id_column} long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that could collide with an operator's internal ones, each holding its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def preserves_conflicting_columns(rows: list[Row], *extra_columns: str) -> bool:
    return bool(rows) and all(
        row[name] == name
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def to_multiset(rows, *columns: str) -> Counter:
    """Convert rows, or the selected columns, to a multiset for order-independent comparison."""

    def to_hashable(value):
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        to_hashable([row[name] for name in columns] if columns else row) for row in rows
    )
