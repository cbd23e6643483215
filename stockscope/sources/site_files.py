"""CSV export of the live lists, for planners to open in a spreadsheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.sources.store import TableStore

SCHEMA = (
    "snapshot_date date, kind string, location string, item string, description string"
)
# Stay below the spreadsheet limit of 1,048,576 rows.
ROWS_PER_FILE = 1_000_000

DELIVERED = "site_lists"
UNFINISHED = "_unfinished"
SUPERSEDED = "_superseded"
# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def encode_site_dir_name(location: Column) -> Column:
    """Encode a location as a unique directory name that is valid on any file system."""
    slug = F.left(F.regexp_replace(location, "[^A-Za-z0-9]+", "_"), F.lit(32))
    return F.when(location.rlike(r"^[A-Z0-9]{1,32}\z"), location).otherwise(
        F.concat_ws("_", slug, F.left(F.sha2(location, 256), F.lit(16)))
    )


def export(store: TableStore, lists_df: DataFrame) -> None:
    """Write CSV files partitioned by list and site, replacing the previous export once complete.

    Files are written to a staging directory that is then renamed to ``site_lists``, so planners
    never see a partial or mixed export. The previous export is archived in ``_superseded``.
    """
    export_df = lists_df.select(
        "snapshot_date",
        "kind",
        "location",
        "item",
        "description",
        F.col("kind").alias("list"),
        encode_site_dir_name(F.col("location")).alias("site"),
    )
    # Rebalancing coalesces a small site into one file and splits a large one across tasks.
    sorted_df = export_df.hint("rebalance", "list", "site").sortWithinPartitions(
        "list", "site", "snapshot_date", "item"
    )
    with store.commit() as txn:
        output_dir = store.folder
        staging_dir = f"{UNFINISHED}/{txn.load_id}"
        writer = sorted_df.write.partitionBy("list", "site")
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            output_dir / staging_dir
        )
        if output_dir.has(DELIVERED):
            output_dir.make(SUPERSEDED)
            output_dir.rename(DELIVERED, f"{SUPERSEDED}/before-{txn.load_id}")
        output_dir.rename(staging_dir, DELIVERED)


def read(store: TableStore) -> DataFrame:
    """Read the latest export. Blank key values become empty strings, blank descriptions null."""
    reader = store.spark.read.schema(f"{SCHEMA}, list string, site string")
    df = reader.options(**_CSV_OPTIONS, multiLine=True).csv(store.folder / DELIVERED)
    return df.drop("list", "site").fillna("", ["location", "item"])
