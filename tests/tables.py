"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockscope.sources.feeds import TABLE_SCHEMAS, Feeds
from stockscope.sources.quantities import MONTHLY_DEMAND_COLUMNS

Rows = Iterable[Mapping[str, object]]


def week(run_index: int) -> date:
    """Return the date of a weekly run, where run 0 is 7 January 2025."""
    return date(2025, 1, 7) + timedelta(weeks=run_index)


def arrival_time(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight on the date of run 0."""
    return datetime(2025, 1, 7) + timedelta(hours=hours)


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named table's schema. Rows default to run 0."""
    rows_with_defaults = [
        {
            "snapshot_date": week(0),
            "loaded_at": arrival_time(6),
            "row_id": row_id,
            **row,
        }
        for row_id, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_feeds(spark: SparkSession, **tables: Rows) -> Feeds:
    """Build in-memory feeds from the given rows. Unspecified tables are empty."""
    return Feeds(
        lambda table_name: spark.createDataFrame(
            make_arrow_table(table_name, tables.get(table_name, ()))
        )
    )


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write the input tables as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_lot_row(site, item, balance, sheet="FG", **overrides) -> dict:
    key_fields = {"sheet": sheet, "location": site, "campus_no": site, "item": item}
    return {**key_fields, "current_inventory_balance": balance, **overrides}


def order(location, sku, customer_cases, transfer_cases=None, **overrides) -> dict:
    quantity_fields = {
        "oo_cases": customer_cases,
        "b_t_open_order_cases": transfer_cases,
    }
    return {
        "location": location,
        "product_label_sku": sku,
        **quantity_fields,
        **overrides,
    }


def forecast(month, location, sku, cases, **overrides) -> dict:
    key_fields = {"location_no": location, "product_label_sku_code": sku}
    return {
        "forecast_month_year_id": month,
        **key_fields,
        "adjusted_forecast_cases": cases,
        **overrides,
    }


def make_listing_row(location, item, family=None, **overrides) -> dict:
    return {"b_p": location, "item_number": item, "mpf_or_line": family, **overrides}


def label(location, item, on_hand, family="LBL", **overrides) -> dict:
    return {
        "bp": location,
        "item_number": item,
        "mpf": family,
        "on_hand": on_hand,
        **overrides,
    }


def link(parent, component, quantity=1.0, demand=(0.0,) * 6, **overrides) -> dict:
    edge_fields = {
        "parent_ref": parent,
        "comp_ref": component,
        "quantity_per": quantity,
    }
    return {**edge_fields, **dict(zip(MONTHLY_DEMAND_COLUMNS, demand)), **overrides}


def status(ref, value, kind="FG", **overrides) -> dict:
    return {"kind": kind, "status_ref": ref, "status": value, **overrides}


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset for order-independent comparison.

    ``columns`` applies only to DataFrames. Floats are rounded to ten significant digits.
    """
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value: object) -> object:
    # A small relative offset keeps short decimals off the rounding boundary at the tenth digit.
    is_fractional = isinstance(value, float | Decimal)
    return float(f"{float(value) * (1 + 1e-12):.9e}") if is_fractional else value


def collect_sorted_refs(df: DataFrame) -> list[str | None]:
    """Collect the ``ref`` column in ascending order, nulls first."""
    return [row.ref for row in df.select("ref").sort("ref").collect()]


def query_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its rows."""
    return query_duckdb(data_dir, sql)[1]


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
