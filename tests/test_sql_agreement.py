"""Every query with an expected-result SQL statement returns the same rows as DuckDB on the stored tables."""

from __future__ import annotations

import pytest

from conftest import check_against_sql
from ledgerline.plans import cleaned, jobs, quality, sales_reports

CASES = [
    (cleaned.normalize_column_names, cleaned.NORMALIZE_COLUMN_NAMES_SQL),
    (cleaned.drop_missing_required, cleaned.DROP_MISSING_REQUIRED_SQL),
    (cleaned.require_nonempty, cleaned.REQUIRE_NONEMPTY_SQL),
    (cleaned.clean_customers, cleaned.CLEAN_CUSTOMERS_SQL),
    (cleaned.clean_products, cleaned.CLEAN_PRODUCTS_SQL),
    (cleaned.clean_sales, cleaned.CLEAN_SALES_SQL),
    (cleaned.clean_sale_items, cleaned.CLEAN_SALE_ITEMS_SQL),
    (cleaned.clean_table, cleaned.CLEAN_TABLE_SQL),
    (cleaned.upper_case, cleaned.UPPER_CASE_SQL),
    (cleaned.capitalize, cleaned.CAPITALIZE_SQL),
    (cleaned.to_double_strict, cleaned.TO_DOUBLE_STRICT_SQL),
    (cleaned.to_numeric_or_null, cleaned.TO_NUMERIC_OR_NULL_SQL),
    (cleaned.to_timestamp_or_null, cleaned.TO_TIMESTAMP_OR_NULL_SQL),
    (cleaned.month_bucket, cleaned.MONTH_BUCKET_SQL),
    (cleaned.month_label, cleaned.MONTH_LABEL_SQL),
    (sales_reports.join_items_products, sales_reports.JOIN_ITEMS_PRODUCTS_SQL),
    (sales_reports.join_items_sales, sales_reports.JOIN_ITEMS_SALES_SQL),
    (sales_reports.join_sales_customers, sales_reports.JOIN_SALES_CUSTOMERS_SQL),
    (sales_reports.quantity_by_product, sales_reports.QUANTITY_BY_PRODUCT_SQL),
    (sales_reports.revenue_by_customer, sales_reports.REVENUE_BY_CUSTOMER_SQL),
    (sales_reports.revenue_by_month, sales_reports.REVENUE_BY_MONTH_SQL),
    (sales_reports.revenue_by_state, sales_reports.REVENUE_BY_STATE_SQL),
    (sales_reports.revenue_by_seller, sales_reports.REVENUE_BY_SELLER_SQL),
    (sales_reports.seller_monthly_revenue, sales_reports.SELLER_MONTHLY_REVENUE_SQL),
    (sales_reports.revenue_cube_state_month, sales_reports.REVENUE_CUBE_STATE_MONTH_SQL),
    (sales_reports.revenue_overcount_by_month, sales_reports.REVENUE_OVERCOUNT_BY_MONTH_SQL),
    (jobs.vehicle_sales_daily_run, jobs.VEHICLE_SALES_DAILY_RUN_SQL),
    (jobs.sales_star_schema, jobs.SALES_STAR_SCHEMA_SQL),
    (sales_reports.top_product, sales_reports.TOP_PRODUCT_SQL),
    (sales_reports.top_customer, sales_reports.TOP_CUSTOMER_SQL),
    (sales_reports.top_month, sales_reports.TOP_MONTH_SQL),
    (sales_reports.top_products_by_units, sales_reports.TOP_PRODUCTS_BY_UNITS_SQL),
    (sales_reports.top_customers_by_revenue, sales_reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (sales_reports.assemble_indicator_row, sales_reports.ASSEMBLE_INDICATOR_ROW_SQL),
    (sales_reports.sales_indicators, sales_reports.SALES_INDICATORS_SQL),
    (sales_reports.yearly_indicators, sales_reports.YEARLY_INDICATORS_SQL),
    (sales_reports.sales_indicators_mapped, sales_reports.SALES_INDICATORS_MAPPED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_at_sf001(spark, sf001, query, sql):
    check_against_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd, query, sql):
    check_against_sql(query(spark, odd), sql, odd)


QUALITY_AND_JOB_CASES = [
    (quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (quality.quarantine_bad_values, quality.QUARANTINE_BAD_VALUES_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.sale_total_reconciliation, quality.SALE_TOTAL_RECONCILIATION_SQL),
    (quality.late_entered_sales, quality.LATE_ENTERED_SALES_SQL),
    (quality.customer_purchase_summary, quality.CUSTOMER_PURCHASE_SUMMARY_SQL),
    (jobs.ingest_sheet, jobs.INGEST_SHEET_SQL),
    (jobs.sales_wide_table, jobs.SALES_WIDE_TABLE_JOB_SQL),
    (jobs.snapshot_table, jobs.SNAPSHOT_TABLE_SQL),
    (jobs.snapshot_database, jobs.SNAPSHOT_DATABASE_SQL),
    (jobs.publish_indicators, jobs.PUBLISH_INDICATORS_SQL),
    (jobs.build_gold, jobs.BUILD_GOLD_SQL),
    (jobs.sales_daily_run, jobs.SALES_DAILY_RUN_SQL),
]


@pytest.mark.parametrize("query,sql", QUALITY_AND_JOB_CASES, ids=[q.__name__ for q, _ in QUALITY_AND_JOB_CASES])
def test_reports_and_jobs_match_duckdb(spark, sf001, query, sql):
    check_against_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", QUALITY_AND_JOB_CASES[:8], ids=[q.__name__ for q, _ in QUALITY_AND_JOB_CASES[:8]])
def test_reports_match_duckdb_on_odd_rows(spark, odd, query, sql):
    check_against_sql(query(spark, odd), sql, odd)
