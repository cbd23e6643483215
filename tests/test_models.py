"""Model tests, evaluated on held-out weeks or labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import chain, cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockscope.models import anomalies, dropout, families, orders
from stockscope.operators import finished_goods
from stockscope.operators.lots import with_site
from stockscope.operators.relational import run_dates
from stockscope.plans.lists_sql import FG_UNIVERSE, FORECAST_HORIZON_MONTHS
from stockscope.sources import scratch
from stockscope.sources.feeds import read_feeds
from stockscope.sources.quantities import BALANCE_COLUMN
from tests.tables import (
    to_multiset,
    make_feeds,
    make_listing_row,
    make_lot_row,
    order,
    query_duckdb_rows,
    week,
)


def test_dropout_risk_ranks_dropped_keys_higher_without_leaking_latest_week(
    spark, medium_dir
):
    tiers = scratch.checkpoint(finished_goods.tiers(read_feeds(spark, medium_dir)))
    scored = dropout.dropout_risk(tiers)

    scores = scored.toPandas()
    dropped_risk = scores.risk[scores.dropped].to_numpy()
    retained_risk = scores.risk[~scores.dropped].to_numpy()
    assert scores.risk.between(0, 1).all()
    assert (np.sign(dropped_risk[:, None] - retained_risk).mean() + 1) / 2 > 0.85

    is_latest_week = F.col("snapshot_date") == run_dates(tiers)[-1]
    perturbed = tiers.where(~is_latest_week | (F.col("location") == "61")).repartition(
        7
    )
    assert to_multiset(dropout.dropout_risk(perturbed).drop("dropped")) == to_multiset(
        scored.drop("dropped")
    )


def test_order_predictions_beat_naive_baseline_without_leaking_latest_week(
    spark, medium_dir
):
    open_orders = read_feeds(spark, medium_dir)["open_orders"]
    predictions = orders.predict_next_week_cases(open_orders)

    log_cases = np.log1p(predictions.toPandas().filter(like="cases"))
    msle = log_cases.sub(log_cases.actual_cases, axis="index").pow(2).mean()
    assert (log_cases.predicted_cases >= 0).all()
    assert msle.predicted_cases < 0.75 * msle.current_cases

    is_latest_week = F.col("snapshot_date") == run_dates(open_orders)[-1]
    perturbed = open_orders.withColumn(
        "oo_cases", F.when(is_latest_week, "999").otherwise(F.col("oo_cases"))
    )
    perturbed_predictions = orders.predict_next_week_cases(perturbed.repartition(7))
    assert to_multiset(perturbed_predictions.drop("actual_cases")) == to_multiset(
        predictions.drop("actual_cases")
    )


@pytest.mark.parametrize(("runs", "rows"), [(2, 0), (3, 1)])
def test_models_require_three_snapshots_and_handle_constant_data(spark, runs, rows):
    order_lines = [
        order("10", "1-A", "5", snapshot_date=week(week_index))
        for week_index in range(runs)
    ]
    feeds = make_feeds(spark, open_orders=order_lines)

    risks = [
        row.risk for row in dropout.dropout_risk(finished_goods.tiers(feeds)).collect()
    ]
    cases = [
        row.predicted_cases
        for row in orders.predict_next_week_cases(feeds["open_orders"]).collect()
    ]

    assert len(risks) == rows and all(0 < risk < 0.5 for risk in risks)
    assert cases == [5] * rows


def compute_expected_profiles(data_dir: str) -> dict[tuple, np.ndarray]:
    monthly_volumes, totals = {}, Counter()
    for *key, month_id, cases in query_duckdb_rows(data_dir, FORECAST_HORIZON_MONTHS):
        totals[tuple(key)] += cases
        if month_id % 100 in range(1, 13) and cases > 0:
            monthly_volumes.setdefault(tuple(key), np.zeros(12))[
                int(month_id % 100) - 1
            ] = cases
    return {
        key: volumes / volumes.sum()
        for key, volumes in monthly_volumes.items()
        if totals[key] > 0 and np.count_nonzero(volumes) >= 6
    }


@pytest.mark.parametrize(("label", "suggestion"), [("LBL", "LBL"), ("MRO", None)])
def test_family_prediction_does_not_leak_own_label(spark, label, suggestion):
    rows = [
        make_listing_row("10", "1", label, description="Label"),
        make_listing_row("10", "2", description=""),
    ]
    materials = families.tokenize_descriptions(
        make_feeds(spark, item_listing=rows)["item_listing"]
    )
    predictions = families.predict_families(materials)
    assert to_multiset(predictions, "item", "predicted_family") == to_multiset(
        [("1", None), ("2", suggestion)]
    )


def test_detects_injected_balance_anomalies_among_normal_movements(spark):
    rng = random.Random(3)
    balances = {
        (f"{item_id}A", week_index): int(base_balance * rng.uniform(0.95, 1.05))
        for item_id, base_balance in enumerate([200, 5_000, 90_000] * 10)
        for week_index in range(12)
    }
    balances |= {
        ("growing", week_index): 1_000 + 100 * week_index for week_index in range(12)
    }
    balances |= {
        ("restocked", week_index): 300 if week_index < 6 else 9_000
        for week_index in range(12)
    }
    injected = {
        ("0A", 5): "spike",
        ("1A", 11): "spike",
        ("2A", 3): "dip",
        ("3A", 7): "negative",
    }
    for item_week, finding in injected.items():
        balances[item_week] = int(
            balances[item_week] * {"spike": 10, "dip": 0.01, "negative": -1}[finding]
        )
    lots = [
        make_lot_row("10", item, str(balance), snapshot_date=week(week_index))
        for (item, week_index), balance in balances.items()
    ]
    lots += [
        make_lot_row("10", "4A", "#REF!"),
        make_lot_row(None, None, "1"),
        make_lot_row("10", "empty", "0"),
    ]

    detected = anomalies.balance_anomalies(
        make_feeds(spark, stock_lots=lots)["stock_lots"]
    )

    assert to_multiset(detected, "item", "snapshot_date", "finding") == to_multiset(
        (item, week(week_index), finding)
        for (item, week_index), finding in injected.items()
    )


@pytest.mark.parametrize("run", [6, -1])
def test_detects_most_anomalies_injected_into_sample_lots(spark, medium_dir, run):
    lots = read_feeds(spark, medium_dir)["stock_lots"]
    snapshot_date = run_dates(lots)[run]
    lots_by_key = defaultdict(list)
    for row in with_site(lots.where(F.col("snapshot_date") == snapshot_date)).collect():
        lots_by_key[row.sheet, row.site, row.item].append(row.asDict())
    factors = {"spike": 10, "dip": 0.1, "zeroed": 0, "doubled": 1}
    eligible_keys = [
        key
        for key, rows in sorted(lots_by_key.items())
        if all(
            re.fullmatch(r"[0-9]+(\.[0-9]+)?", row[BALANCE_COLUMN] or "")
            for row in rows
        )
        and sum(float(row[BALANCE_COLUMN]) for row in rows) >= 50
    ]
    # The injected anomalies are synthetic.
    injected = dict(zip(eligible_keys[::2], cycle(factors)))
    for key, finding in injected.items():
        factor = factors[finding]
        scaled_rows = [
            row | {BALANCE_COLUMN: str(float(row[BALANCE_COLUMN]) * factor)}
            for row in lots_by_key[key]
        ]
        lots_by_key[key] = scaled_rows * (2 if finding == "doubled" else 1)
    perturbed_snapshot = make_feeds(spark, stock_lots=chain(*lots_by_key.values()))[
        "stock_lots"
    ]

    detected = anomalies.balance_anomalies(
        lots.where(F.col("snapshot_date") != snapshot_date).union(perturbed_snapshot)
    )

    findings = {
        (r.snapshot_date, r.sheet, r.site, r.item): r.finding
        for r in detected.collect()
    }
    true_positives = Counter(
        kind
        for key, kind in injected.items()
        if findings.pop((snapshot_date, *key), "") == kind
    )
    for finding, count in Counter(injected.values()).items():
        assert count >= 25 and true_positives[finding] >= 0.7 * count
    key_week_count = (
        with_site(lots)
        .select("snapshot_date", "sheet", "site", "item")
        .distinct()
        .count()
    )
    assert len(findings) < 0.02 * key_week_count
