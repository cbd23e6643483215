"""The names of the quantity columns in the exports."""

BALANCE_COLUMN = "current_inventory_balance"
ORDER_CASES_COLUMNS = ("oo_cases", "b_t_open_order_cases")
FORECAST_CASES_COLUMN = "adjusted_forecast_cases"
MONTHLY_DEMAND_COLUMNS = tuple(f"mon_{letter}_dep_demand" for letter in "abcdef")
HEALTH_STOCK_COLUMNS = ("usable", "quality_hold", "soft_hold")
HEALTH_ORDER_COLUMNS = ("cust_ord_in_next_28_days", "mfg_cust_ord_in_next_28_days")
HEALTH_FORECAST_COLUMNS = (
    "total_forecast_next_12_months",
    "total_mfg_forecast_next_12_months",
)
HEALTH_DEMAND_COLUMN = "total_dep_demand_next_6_months"
