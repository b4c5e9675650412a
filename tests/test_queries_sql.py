"""Every query with a SQL statement returns the statement's rows (DuckDB).

Runs over the small and the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_dir, duck
from shelflake.plans import chain_queries as A
from shelflake.plans import chain_sql as U
from shelflake.plans import expected_sql as S
from shelflake.plans import layer_queries as L
from shelflake.plans import market_queries as K
from shelflake.plans import market_sql as N
from shelflake.plans import page_queries as G
from shelflake.plans import report_queries as Q

QUERIES = {
    "bronze_full_load": (L.bronze_full_load, S.BRONZE_FULL_LOAD_SQL),
    "silver_listings": (L.silver_listings, S.SILVER_LISTINGS_SQL),
    "gold_dashboard_mart": (L.gold_dashboard_mart, S.GOLD_DASHBOARD_MART_SQL),
    "latest_snapshot_view": (L.latest_snapshot_view, S.LATEST_SNAPSHOT_VIEW_SQL),
    "latest_snapshot_in_memory": (L.latest_snapshot_in_memory, S.LATEST_SNAPSHOT_VIEW_SQL),
    "derive_scrape_date": (L.derive_scrape_date, S.DERIVE_SCRAPE_DATE_SQL),
    "format_run_time": (L.format_run_time, S.FORMAT_RUN_TIME_SQL),
    "parse_star_map": (L.parse_star_map, S.PARSE_STAR_MAP_SQL),
    "parse_review_count": (L.parse_review_count, S.PARSE_REVIEW_COUNT_SQL),
    "parse_sales_count": (L.parse_sales_count, S.PARSE_SALES_COUNT_SQL),
    "parse_sales_count_exact": (L.parse_sales_count_exact, S.PARSE_SALES_COUNT_EXACT_SQL),
    "parse_rating": (L.parse_rating, S.PARSE_RATING_SQL),
    "parse_money": (L.parse_money, S.PARSE_MONEY_SQL),
    "parse_star_percent": (L.parse_star_percent, S.PARSE_STAR_PERCENT_SQL),
    "short_name": (L.short_name, S.SHORT_NAME_SQL),
    "repair_text": (L.repair_text, S.REPAIR_TEXT_SQL),
    "default_image": (L.default_image, S.DEFAULT_IMAGE_SQL),
    "standardize_nulls": (L.standardize_nulls_query, S.STANDARDIZE_NULLS_SQL),
    "drop_missing": (L.drop_missing, S.DROP_MISSING_SQL),
    "impute_price_pair": (L.impute_price_pair, S.IMPUTE_PRICE_PAIR_SQL),
    "new_landing_files": (L.new_landing_files, S.NEW_LANDING_FILES_SQL),
    "ledger_update": (L.ledger_update, S.LEDGER_UPDATE_SQL),
    "read_stage_marks": (L.read_stage_marks, S.READ_STAGE_MARKS_SQL),
    "advance_watermark": (L.advance_watermark, S.ADVANCE_WATERMARK_SQL),
    "bronze_ingest_new_files": (L.bronze_ingest_new_files, S.BRONZE_INGEST_NEW_FILES_SQL),
    "silver_incremental_run": (L.silver_incremental_run, S.SILVER_INCREMENTAL_RUN_SQL),
    "gold_incremental_run": (L.gold_incremental_run, S.GOLD_INCREMENTAL_RUN_SQL),
    "end_to_end_refresh": (L.end_to_end_refresh, S.END_TO_END_REFRESH_SQL),
    "restart_after_stop": (L.restart_after_stop, S.RESTART_AFTER_STOP_SQL),
    "reprocess_from_date": (L.reprocess_from_date, S.REPROCESS_FROM_DATE_SQL),
    "schema_checked_append": (L.schema_checked_append, S.SCHEMA_CHECKED_APPEND_SQL),
    "rows_per_scrape_date": (L.rows_per_scrape_date, S.ROWS_PER_SCRAPE_DATE_SQL),
    "max_scrape_date": (L.max_scrape_date, S.MAX_SCRAPE_DATE_SQL),
    "preview_bronze": (Q.preview_bronze, S.PREVIEW_BRONZE_SQL),
    "null_profile_bronze": (Q.null_profile_bronze, S.NULL_PROFILE_BRONZE_SQL),
    "null_profile_gold": (Q.null_profile_gold, S.NULL_PROFILE_GOLD_SQL),
    "column_summary": (Q.column_summary, S.COLUMN_SUMMARY_SQL),
    "file_quality_report": (Q.file_quality_report, S.FILE_QUALITY_REPORT_SQL),
    "quarantine_rejected_rows": (Q.quarantine_rejected_rows, S.QUARANTINE_REJECTED_ROWS_SQL),
    "duplicate_delivery_report": (Q.duplicate_delivery_report, S.DUPLICATE_DELIVERY_REPORT_SQL),
    "late_file_report": (Q.late_file_report, S.LATE_FILE_REPORT_SQL),
    "category_coverage": (Q.category_coverage, S.CATEGORY_COVERAGE_SQL),
    "category_daily_summary": (Q.category_daily_summary, S.CATEGORY_DAILY_SUMMARY_SQL),
    "latest_per_category": (Q.latest_per_category, S.LATEST_PER_CATEGORY_SQL),
    "top_discounts_latest": (Q.top_discounts_latest, S.TOP_DISCOUNTS_LATEST_SQL),
    "best_rated_in_budget": (Q.best_rated_in_budget, S.BEST_RATED_IN_BUDGET_SQL),
    "price_history": (Q.price_history, S.PRICE_HISTORY_SQL),
    "price_drop_alerts": (Q.price_drop_alerts, S.PRICE_DROP_ALERTS_SQL),
    "product_first_last_seen": (Q.product_first_last_seen, S.PRODUCT_FIRST_LAST_SEEN_SQL),
    "new_and_dropped_products": (Q.new_and_dropped_products, S.NEW_AND_DROPPED_PRODUCTS_SQL),
    "review_velocity": (Q.review_velocity, S.REVIEW_VELOCITY_SQL),
    "search_rank_tracking": (Q.search_rank_tracking, S.SEARCH_RANK_TRACKING_SQL),
    "negative_discount_report": (Q.negative_discount_report, S.NEGATIVE_DISCOUNT_REPORT_SQL),
    "histogram_rating_gap": (Q.histogram_rating_gap, S.HISTOGRAM_RATING_GAP_SQL),
    "search_page_grid": (Q.search_page_grid, S.SEARCH_PAGE_GRID_SQL),
    "duplicate_page_captures": (Q.duplicate_page_captures, S.DUPLICATE_PAGE_CAPTURES_SQL),
    "register_catalog": (Q.register_catalog, S.REGISTER_CATALOG_SQL),
    "validated_refresh": (K.validated_refresh, N.VALIDATED_REFRESH_SQL),
    "category_revenue_by_month": (K.category_revenue_by_month, N.CATEGORY_REVENUE_BY_MONTH_SQL),
    "price_index_by_category": (K.price_index_by_category, N.PRICE_INDEX_BY_CATEGORY_SQL),
    "discount_against_history": (K.discount_against_history, N.DISCOUNT_AGAINST_HISTORY_SQL),
    "undo_last_load": (A.undo_last_load, U.UNDO_LAST_LOAD_SQL),
    "monthly_schedule_replay": (A.monthly_schedule_replay, U.MONTHLY_SCHEDULE_REPLAY_SQL),
    "csv_export_roundtrip": (G.csv_export_roundtrip, S.CSV_EXPORT_ROUNDTRIP_SQL),
}

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    fn, sql = QUERIES[name]
    assert_same(fn(spark, folder), con, sql)
