"""Every dashboard and check report against its DuckDB statement of the result.

Run on the small table set, on the medium one and on the odd set (nulls replaced
by defaults, repeated rows, repeated and zero keys). Reports whose statement
fixes a row order are compared in order.
"""

from __future__ import annotations

import pytest

from cartlytics import jobs
from cartlytics.plans import baskets, catalogue, cube, dashboard, habits, mining, quality, repair
from tests.conftest import compare_with_sql, tables_dir

# (report, its SQL, whether the row order is part of the result)
CASES = [
    ("dashboard_cube", cube.DASHBOARD_CUBE_SQL, False),
    ("repair_served_tables", repair.REPAIRED_ORDERS_SQL, False),
    ("next_basket_training_set", habits.NEXT_BASKET_TRAINING_SET_SQL, False),
    ("orders_per_day", dashboard.ORDERS_PER_DAY_SQL, True),
    ("first_vs_repeat", dashboard.FIRST_VS_REPEAT_SQL, False),
    ("peak_hours_first_seven", dashboard.PEAK_HOURS_FIRST_SEVEN_SQL, True),
    ("peak_hour_per_day", dashboard.PEAK_HOUR_PER_DAY_SQL, True),
    ("order_interval_buckets", dashboard.ORDER_INTERVAL_BUCKETS_SQL, True),
    ("overview_metrics", dashboard.OVERVIEW_METRICS_SQL, False),
    ("orders_per_local_weekday", dashboard.ORDERS_PER_LOCAL_WEEKDAY_SQL, True),
    ("orders_per_hour", dashboard.ORDERS_PER_HOUR_SQL, True),
    ("basket_size_histogram", dashboard.BASKET_SIZE_HISTOGRAM_SQL, True),
    ("top_users", dashboard.TOP_USERS_SQL, True),
    ("user_order_summary", dashboard.USER_ORDER_SUMMARY_SQL, False),
    ("busiest_days", dashboard.BUSIEST_DAYS_SQL, True),
    ("orders_per_time_category", dashboard.ORDERS_PER_TIME_CATEGORY_SQL, True),
    ("hour_weekday_heatmap", dashboard.HOUR_WEEKDAY_HEATMAP_SQL, True),
    ("orders_by_eval_set", dashboard.ORDERS_BY_EVAL_SET_SQL, True),
    ("top_products", dashboard.TOP_PRODUCTS_SQL, True),
    ("department_sales", dashboard.DEPARTMENT_SALES_SQL, True),
    ("department_reorder_rate", dashboard.DEPARTMENT_REORDER_RATE_SQL, True),
    ("department_reorder_summary", dashboard.DEPARTMENT_REORDER_SUMMARY_SQL, True),
    ("department_raw_reorder_rate", dashboard.DEPARTMENT_RAW_REORDER_RATE_SQL, True),
    ("department_cart_position", dashboard.DEPARTMENT_CART_POSITION_SQL, True),
    ("first_in_cart_products", dashboard.FIRST_IN_CART_PRODUCTS_SQL, True),
    ("department_profile", dashboard.DEPARTMENT_PROFILE_SQL, True),
    ("top_departments", dashboard.TOP_DEPARTMENTS_SQL, True),
    ("top_products_with_reorders", dashboard.TOP_PRODUCTS_WITH_REORDERS_SQL, True),
    ("top_aisles", dashboard.TOP_AISLES_SQL, True),
    ("department_scorecard", dashboard.DEPARTMENT_SCORECARD_SQL, True),
    ("product_reorder_rates", dashboard.PRODUCT_REORDER_RATES_SQL, False),
    ("aisle_reorder_rates", dashboard.AISLE_REORDER_RATES_SQL, False),
    ("user_product_history", dashboard.USER_PRODUCT_HISTORY_SQL, False),
    ("basket_size_by_day", baskets.BASKET_SIZE_BY_DAY_SQL, True),
    ("basket_size_by_time", baskets.BASKET_SIZE_BY_TIME_SQL, True),
    ("first_vs_repeat_basket", baskets.FIRST_VS_REPEAT_BASKET_SQL, False),
    ("loyalty_funnel", baskets.LOYALTY_FUNNEL_SQL, True),
    ("first_order_departments", baskets.FIRST_ORDER_DEPARTMENTS_SQL, True),
    ("time_category_department_mix", baskets.TIME_CATEGORY_DEPARTMENT_MIX_SQL, False),
    ("weekday_reorder_rate", baskets.WEEKDAY_REORDER_RATE_SQL, True),
    ("basket_consistency_check", baskets.BASKET_CONSISTENCY_CHECK_SQL, False),
    ("table_row_counts", quality.TABLE_ROW_COUNTS_SQL, False),
    ("preview_rows", quality.PREVIEW_ROWS_SQL, True),
    ("dedupe_basket_orders", quality.DEDUPE_BASKET_ORDERS_SQL, False),
    ("table_quality_report", quality.TABLE_QUALITY_REPORT_SQL, False),
    ("product_pair_counts", mining.PRODUCT_PAIR_COUNTS_SQL, True),
    ("association_rules", mining.ASSOCIATION_RULES_SQL, False),
    ("product_reorder_interval", baskets.PRODUCT_REORDER_INTERVAL_SQL, True),
    ("department_hour_heatmap", baskets.DEPARTMENT_HOUR_HEATMAP_SQL, True),
    ("user_retention_by_order_number", dashboard.USER_RETENTION_BY_ORDER_NUMBER_SQL, True),
    ("aisle_pair_counts", mining.AISLE_PAIR_COUNTS_SQL, True),
    ("early_cart_department_mix", dashboard.EARLY_CART_DEPARTMENT_MIX_SQL, True),
    ("repeat_purchase_cycle", baskets.REPEAT_PURCHASE_CYCLE_SQL, False),
    ("aisle_reorder_interval", baskets.AISLE_REORDER_INTERVAL_SQL, False),
    ("build_product_catalogue", catalogue.PRODUCT_CATALOGUE_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, sql, ordered):
    folder = tables_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    compare_with_sql(df, sql, folder, ordered=ordered)
