"""Schemas and readers for the input tables and the feeds derived from them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stockscope.functions.dates import is_in_dates
from stockscope.sources.files import Folder
from stockscope.sources.quantities import (
    BALANCE_COLUMN,
    MONTHLY_DEMAND_COLUMNS,
    FORECAST_CASES_COLUMN,
    HEALTH_DEMAND_COLUMN,
    HEALTH_FORECAST_COLUMNS,
    HEALTH_ORDER_COLUMNS,
    HEALTH_STOCK_COLUMNS,
    ORDER_CASES_COLUMNS,
)
from stockscope.sources.spreadsheet_files import (
    FileNamingConvention,
    read_exports,
    read_lookup,
)

# A weekly run date, as a date or ISO string; None selects all runs.
RunDate = date | str | None


def _build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from names or ``(name, type)`` pairs, defaulting to ``StringType``."""
    fields = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType([StructField(name, data_type) for name, data_type in fields])


_SNAPSHOT_DATE_FIELD = ("snapshot_date", DateType())
_INGESTION_FIELDS = (_SNAPSHOT_DATE_FIELD, ("loaded_at", TimestampNTZType()))

TABLE_SCHEMAS = {
    "stock_lots": _build_schema(
        *_INGESTION_FIELDS,
        "sheet",
        "location",
        "campus_no",
        "item",
        ("lot_id", LongType()),
        "lot_status",
        BALANCE_COLUMN,
    ),
    "open_orders": _build_schema(
        *_INGESTION_FIELDS,
        ("order_line_id", LongType()),
        ("customer_id", LongType()),
        ("due_date", DateType()),
        "location",
        "product_label_sku",
        *ORDER_CASES_COLUMNS,
    ),
    "forecast": _build_schema(
        *_INGESTION_FIELDS,
        "forecast_month_year_id",
        "location_no",
        "product_label_sku_code",
        ("customer_id", LongType()),
        FORECAST_CASES_COLUMN,
    ),
    "item_listing": _build_schema(
        ("row_id", LongType()),
        *_INGESTION_FIELDS,
        "b_p",
        "item_number",
        "description",
        "mpf_or_line",
        "planner",
    ),
    "label_stock": _build_schema(
        *_INGESTION_FIELDS, "bp", "item_number", "mpf", "on_hand"
    ),
    "bom_demand": _build_schema(
        *_INGESTION_FIELDS,
        "parent_ref",
        "comp_ref",
        ("quantity_per", DoubleType()),
        *((month, DoubleType()) for month in MONTHLY_DEMAND_COLUMNS),
    ),
    "health_fg": _build_schema(
        *_INGESTION_FIELDS,
        "ref",
        "loc",
        "campus",
        "item_2",
        "base",
        *HEALTH_STOCK_COLUMNS,
        *HEALTH_ORDER_COLUMNS,
        *HEALTH_FORECAST_COLUMNS,
    ),
    "health_rm": _build_schema(
        *_INGESTION_FIELDS, "loc_sku", *HEALTH_STOCK_COLUMNS, HEALTH_DEMAND_COLUMN
    ),
    "item_status": _build_schema(*_INGESTION_FIELDS, "kind", "status_ref", "status"),
    "campus_map": _build_schema("location", "campus"),
    "sheet_rows": _build_schema(
        ("sheet_id", LongType()),
        _SNAPSHOT_DATE_FIELD,
        "feed",
        ("row_no", IntegerType()),
        ("cells", ArrayType(StringType())),
    ),
    "workbooks": _build_schema(
        ("file_id", LongType()),
        *_INGESTION_FIELDS,
        "report",
        "file_path",
        ("content", BinaryType()),
    ),
}

# Feeds that share a table: feed -> (table, discriminator column, value).
SHARED_TABLE_FILTERS = {
    "stock_fg": ("stock_lots", "sheet", "FG"),
    "stock_rm": ("stock_lots", "sheet", "RM"),
    "status_fg": ("item_status", "kind", "FG"),
    "status_rm": ("item_status", "kind", "RM"),
}


class InputError(ValueError):
    """Raised when an input is missing or lacks a column required by its schema."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of ``table``."""
    schema = TABLE_SCHEMAS[table]
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise InputError(
            f"feed {table} lacks the column(s) {', '.join(missing_columns)}"
        )
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


class Feeds(Mapping[str, DataFrame]):
    """Input DataFrames keyed by table or feed name. Tables are loaded lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        """``open_table`` maps a table name to a DataFrame, e.g. ``spark.table``."""
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in SHARED_TABLE_FILTERS:
            table, column, value = SHARED_TABLE_FILTERS[name]
            return self[table].filter(F.col(column) == value)
        if name not in TABLE_SCHEMAS:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._open_table(name), name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter((*TABLE_SCHEMAS, *SHARED_TABLE_FILTERS))

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS) + len(SHARED_TABLE_FILTERS)

    def of_run(self, run_date: RunDate) -> Feeds:
        """Filter to one weekly run, or return all runs if ``run_date`` is None."""
        if isinstance(run_date, str):
            run_date = date.fromisoformat(run_date)
        return self if run_date is None else self.in_weeks([run_date])

    def in_weeks(self, run_dates: Iterable[date]) -> Feeds:
        """Filter to the given weekly runs, keeping undated workbooks, which may belong to them."""
        date_filter = is_in_dates(run_dates)

        def open_table(table: str) -> DataFrame:
            if table == "workbooks":
                return self[table].filter(date_filter | F.col("snapshot_date").isNull())
            has_snapshot_date = "snapshot_date" in TABLE_SCHEMAS[table].names
            return self[table].filter(date_filter) if has_snapshot_date else self[table]

        return Feeds(open_table)


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate = None,
    naming: FileNamingConvention | None = None,
    export_dirs: Sequence[str] = (),
) -> Feeds:
    """Read the feeds in ``data_dir``, optionally filtered to one weekly run.

    Each table is read from the Parquet file or directory ``<table>.parquet``. Two tables can fall
    back to spreadsheets: a ``workbooks`` directory of files that follow ``naming``, and
    ``campus_map.xlsx``. If ``export_dirs`` is given, workbooks are read from there instead.
    """
    folder = Folder(spark, data_dir)

    def open_table(table: str) -> DataFrame:
        if table == "workbooks" and export_dirs:
            if missing_dirs := [
                path for path in export_dirs if not Folder(spark, path).has("")
            ]:
                raise InputError(f"there is no folder {missing_dirs[0]}")
            return read_exports(spark, export_dirs, naming)
        if folder.has(f"{table}.parquet"):
            return spark.read.parquet(folder / f"{table}.parquet")
        if table == "workbooks" and folder.has("workbooks"):
            return read_exports(spark, folder / "workbooks", naming)
        if table == "campus_map" and folder.has("campus_map.xlsx"):
            return read_lookup(spark, folder / "campus_map.xlsx")
        raise InputError(f"feed {table} is not in {data_dir}")

    return Feeds(open_table).of_run(run_date)
