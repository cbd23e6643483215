"""Tests for restating live lists after late-arriving data."""

from __future__ import annotations

from datetime import timedelta

import duckdb
import pytest

from stockscope.operators.live_lists import INPUT_TABLES
from stockscope.plans.history import restate_late_weeks
from stockscope.plans.lists_sql import COMBINED_UNIVERSE
from stockscope.sources.store import Transaction, TableStore
from tests.tables import (
    arrival_time,
    to_multiset,
    make_lot_row,
    collect_sorted_refs,
    week,
    write_tables,
)


def test_change_log_matches_diffs_between_daily_full_recomputes(
    spark, dirty_dir, output_dir
):
    with duckdb.connect() as conn:
        delay_expr = "loaded_at::DATE - snapshot_date"
        from_clauses = {
            table: f"FROM '{dirty_dir}/{table}.parquet'" for table in INPUT_TABLES
        }
        delays_sql = " UNION ".join(
            f"SELECT greatest({delay_expr}, 0) {from_clause}"
            for from_clause in from_clauses.values()
        )
        conn.sql(f"CREATE VIEW campus_map AS FROM '{dirty_dir}/campus_map.parquet'")
        previous_keys, expected = set(), []
        for (delay_days,) in sorted({(0,), *conn.sql(delays_sql).fetchall()}):
            for table, from_clause in from_clauses.items():
                conn.sql(
                    f"CREATE OR REPLACE VIEW {table} AS {from_clause} WHERE {delay_expr} <= {delay_days}"
                )
            current_keys = {row[:4] for row in conn.sql(COMBINED_UNIVERSE).fetchall()}
            for key in current_keys ^ previous_keys if delay_days else ():
                movement = "added" if key in current_keys else "withdrawn"
                expected.append((*key, key[0] + timedelta(delay_days), movement))
            previous_keys = current_keys

    assert {row[-1] for row in expected} == {"added", "withdrawn"}
    assert to_multiset(restate_late_weeks(spark, dirty_dir, output_dir)) == to_multiset(
        expected
    )
    assert to_multiset(
        TableStore(spark, output_dir).read("live_lists").drop("ref")
    ) == to_multiset(current_keys)


def test_reruns_restate_only_weeks_with_late_rows(
    spark, tmp_path, output_dir, monkeypatch
):
    store = TableStore(spark, output_dir)
    on_time_lots = [
        make_lot_row("10", "1A", "5"),
        make_lot_row("10", "9A", "5", snapshot_date=week(1)),
    ]
    late_lots = [
        make_lot_row("10", "2A", "5", loaded_at=arrival_time(24)),
        make_lot_row("10", "1A", None, loaded_at=arrival_time(50)),
    ]

    def run_restatement(*lots):
        return restate_late_weeks(
            spark, write_tables(tmp_path / "in", stock_lots=lots), output_dir
        )

    def get_data_files() -> set[str]:
        return {
            *store.read("live_lists").inputFiles(),
            *store.read("late_movements").inputFiles(),
        }

    assert run_restatement(*on_time_lots).isEmpty()
    published_files = get_data_files()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "note", lambda *_: 1 / 0)
        run_restatement(*on_time_lots, *late_lots)
    assert get_data_files() == published_files

    assert to_multiset(
        run_restatement(*on_time_lots, *late_lots), "item", "known_on", "movement"
    ) == to_multiset(
        [
            ("2A", week(0) + timedelta(1), "added"),
            ("1A", week(0) + timedelta(2), "withdrawn"),
        ]
    )
    assert collect_sorted_refs(store.read("live_lists")) == ["10_2A", "10_9A"]
    restated_files = get_data_files()
    assert len(restated_files & published_files) == 1
    run_restatement(*on_time_lots, *late_lots)
    assert get_data_files() == restated_files
