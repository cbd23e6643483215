"""Tests for material requirements against hand-computed results and a Python reference."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stockscope.plans.bom import material_requirements_plan
from stockscope.plans.sql_terms import canonical_id_sql, number, quantity
from stockscope.sources.store import TableStore
from tests.tables import (
    to_multiset,
    forecast,
    label,
    link,
    make_lot_row,
    query_duckdb_rows,
    write_tables,
)


def test_nets_stock_at_every_bom_level_and_excludes_cycles(spark, tmp_path, output_dir):
    links = [
        link("1-1-A", "1-007", 2),
        link("2-1A", "2-7", 1),
        link("1-7", "1-8", 0.3333333),
    ]
    links += [link("1-1A", "1-8", 1), link("1-1A", "1-5", 0), link("1-1A", "no item")]
    links += [link("1-8", "1-L"), link("1-L", "2-L"), link("1-L", "1-M")]
    monthly_cases = [
        ("202501", "4"),
        ("202502.0", "4"),
        ("202503", "-9"),
        ("202507", "9"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        bom_demand=links,
        forecast=[
            forecast(month, "10", "1-A", cases) for month, cases in monthly_cases
        ],
        stock_lots=[
            make_lot_row("10", "1A", "3"),
            make_lot_row("1", "07", "5", "RM"),
            make_lot_row("1", "8", "-4", "RM"),
        ],
        label_stock=[label("10", "7.0", "1"), label("10", "7", "50", "PKG")],
    )

    plan = material_requirements_plan(spark, data_dir, output_dir)

    assert plan.count() == 18
    assert to_multiset(plan.filter("gross > 0").drop("snapshot_date")) == to_multiset(
        [
            ("1A", 1, 3, 4, 1),
            ("1A", 2, 3, 4, 4),
            ("7", 1, 6, 2, 0),
            ("7", 2, 6, 8, 4),
            ("8", 1, 0, 1, 1),
            ("8", 2, 0, 5.333332, 5.333332),
        ]
    )
    assert to_multiset(
        TableStore(spark, output_dir).read("looping_items"), "item"
    ) == to_multiset([("L",), ("M",)])


@pytest.mark.parametrize("tables", ["small_dir", "dirty_dir", "empty_dir"])
def test_requirements_plan_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def normalize_code_sql(expr: str) -> str:
        stripped = f"nullif(replace({expr}, '-', ''), '')"
        return f"coalesce({canonical_id_sql(stripped)}, {stripped})"

    def query_totals(sql: str) -> dict:
        clamped_totals_sql = (
            f"SELECT * EXCLUDE (n), greatest(sum(n), 0) FROM ({sql}) GROUP BY ALL"
        )
        rows = query_duckdb_rows(data_dir, clamped_totals_sql)
        return defaultdict(Decimal, {row[:-1]: row[-1] for row in rows})

    stock = query_totals(
        f"SELECT snapshot_date, {normalize_code_sql('item')} AS code, {quantity('n')} AS n FROM ("
        " SELECT snapshot_date, item, current_inventory_balance AS n FROM stock_lots UNION ALL"
        " SELECT snapshot_date, item_number, on_hand FROM label_stock WHERE mpf = 'LBL')"
    )
    independent_demand = query_totals(
        f"SELECT snapshot_date, {normalize_code_sql('product_label_sku_code')} AS code,"
        f" {number('forecast_month_year_id')} AS id, {quantity('adjusted_forecast_cases')} AS n"
        " FROM forecast"
    )
    endpoint_exprs = [
        normalize_code_sql(f"regexp_extract({ref}, '(?s)-(.*)', 1)")
        for ref in ("parent_ref", "comp_ref")
    ]
    max_quantity_sql = f"max({number('quantity_per')})"
    links_sql = f"SELECT snapshot_date, {', '.join(endpoint_exprs)}, {max_quantity_sql} FROM bom_demand"
    parents = defaultdict(dict)
    net_requirements = {}
    expected = []
    for day, parent, component, quantity_per in query_duckdb_rows(
        data_dir, f"{links_sql} GROUP BY ALL"
    ):
        if parent and component and quantity_per and quantity_per > 0:
            parents[day, component][day, parent] = quantity_per
            parents.setdefault((day, parent), {})
    while ready_keys := [
        k
        for k in parents.keys() - net_requirements
        if parents[k].keys() <= net_requirements.keys()
    ]:
        for day, item in ready_keys:
            remaining_stock, net_requirements[day, item] = stock[day, item], []
            for month_offset in range(6):
                year_offset, month = divmod(day.month - 1 + month_offset, 12)
                gross = independent_demand[
                    day, item, (day.year + year_offset) * 100 + month + 1
                ] + sum(
                    (net_requirements[parent][month_offset] * quantity_per).quantize(
                        Decimal("1e-6"), ROUND_HALF_UP
                    )
                    for parent, quantity_per in parents[day, item].items()
                )
                net_requirements[day, item].append(gross - min(gross, remaining_stock))
                remaining_stock -= min(gross, remaining_stock)
                quantities = stock[day, item], gross, net_requirements[day, item][-1]
                expected.append((day, item, month_offset + 1, *quantities))

    assert to_multiset(material_requirements_plan(spark, data_dir)) == to_multiset(
        expected
    )
