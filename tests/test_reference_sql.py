"""Every report with a SQL statement of its result matches it, on the small tables
with nulls, repeated rows and repeated keys."""

import pytest

from orderlens.plans import cleaning_job, dashboard, planning, profiles, sales_reports, segments, versions
from oracle import assert_same

CASES = {
    "read_raw_order_lines": (cleaning_job.read_raw_order_lines, cleaning_job.RAW_ORDER_LINES_SQL),
    "clean_order_lines": (cleaning_job.clean_order_lines, cleaning_job.CLEAN_ORDER_LINES_SQL),
    "cleaning_audit": (cleaning_job.cleaning_audit, cleaning_job.CLEANING_AUDIT_SQL),
    "reload_cleaned_table": (cleaning_job.reload_cleaned_table, cleaning_job.RELOAD_CLEANED_TABLE_SQL),
    "profile_shape": (profiles.profile_shape, profiles.PROFILE_SHAPE_SQL),
    "profile_missing": (profiles.profile_missing, profiles.PROFILE_MISSING_SQL),
    "duplicate_count": (profiles.duplicate_count, profiles.DUPLICATE_COUNT_SQL),
    "top_values": (profiles.top_values, profiles.TOP_VALUES_SQL),
    "check_required_columns": (profiles.check_required_columns, profiles.CHECK_REQUIRED_COLUMNS_SQL),
    "column_profile": (profiles.column_profile, profiles.COLUMN_PROFILE_SQL),
    "monthly_trend": (sales_reports.monthly_trend, sales_reports.MONTHLY_TREND_SQL),
    "category_monthly_trend": (sales_reports.category_monthly_trend, sales_reports.CATEGORY_MONTHLY_TREND_SQL),
    "weekday_sales": (sales_reports.weekday_sales, sales_reports.WEEKDAY_SALES_SQL),
    "quarterly_revenue": (sales_reports.quarterly_revenue, sales_reports.QUARTERLY_REVENUE_SQL),
    "monthly_growth": (sales_reports.monthly_growth, sales_reports.MONTHLY_GROWTH_SQL),
    "latest_growth": (sales_reports.latest_growth, sales_reports.LATEST_GROWTH_SQL),
    "best_worst_month": (sales_reports.best_worst_month, sales_reports.BEST_WORST_MONTH_SQL),
    "best_weekday": (sales_reports.best_weekday, sales_reports.BEST_WEEKDAY_SQL),
    "fulfilment_breakdown": (sales_reports.fulfilment_breakdown, sales_reports.FULFILMENT_BREAKDOWN_SQL),
    "channel_breakdown": (sales_reports.channel_breakdown, sales_reports.CHANNEL_BREAKDOWN_SQL),
    "service_level_breakdown": (sales_reports.service_level_breakdown, sales_reports.SERVICE_LEVEL_BREAKDOWN_SQL),
    "status_distribution": (sales_reports.status_distribution, sales_reports.STATUS_DISTRIBUTION_SQL),
    "bracket_counts": (sales_reports.bracket_counts, sales_reports.BRACKET_COUNTS_SQL),
    "revenue_kpis": (sales_reports.revenue_kpis, sales_reports.REVENUE_KPIS_SQL),
    "distinct_kpis": (sales_reports.distinct_kpis, sales_reports.DISTINCT_KPIS_SQL),
    "status_rates": (sales_reports.status_rates, sales_reports.STATUS_RATES_SQL),
    "b2b_kpis": (sales_reports.b2b_kpis, sales_reports.B2B_KPIS_SQL),
    "kpi_scorecard": (sales_reports.kpi_scorecard, sales_reports.KPI_SCORECARD_SQL),
    "top_products": (sales_reports.top_products, sales_reports.TOP_PRODUCTS_SQL),
    "bottom_products": (sales_reports.bottom_products, sales_reports.BOTTOM_PRODUCTS_SQL),
    "top_categories": (sales_reports.top_categories, sales_reports.TOP_CATEGORIES_SQL),
    "top_sizes": (sales_reports.top_sizes, sales_reports.TOP_SIZES_SQL),
    "top_states": (sales_reports.top_states, sales_reports.TOP_STATES_SQL),
    "top_cities": (sales_reports.top_cities, sales_reports.TOP_CITIES_SQL),
    "product_concentration": (sales_reports.product_concentration, sales_reports.PRODUCT_CONCENTRATION_SQL),
    "state_concentration": (sales_reports.state_concentration, sales_reports.STATE_CONCENTRATION_SQL),
    "category_share": (sales_reports.category_share, sales_reports.CATEGORY_SHARE_SQL),
    "fulfilment_share": (sales_reports.fulfilment_share, sales_reports.FULFILMENT_SHARE_SQL),
    "price_statistics": (sales_reports.price_statistics, sales_reports.PRICE_STATISTICS_SQL),
    "price_percentiles": (sales_reports.price_percentiles, sales_reports.PRICE_PERCENTILES_SQL),
    "price_histogram": (sales_reports.price_histogram, sales_reports.PRICE_HISTOGRAM_SQL),
    "price_boxplot": (sales_reports.price_boxplot, sales_reports.PRICE_BOXPLOT_SQL),
    "correlation_matrix": (sales_reports.correlation_matrix, sales_reports.CORRELATION_MATRIX_SQL),
    "strong_correlations": (sales_reports.strong_correlations, sales_reports.STRONG_CORRELATIONS_SQL),
    "numeric_summary": (sales_reports.numeric_summary, sales_reports.NUMERIC_SUMMARY_SQL),
    "date_features": (sales_reports.date_features, sales_reports.DATE_FEATURES_SQL),
    "remove_outliers_iqr": (sales_reports.remove_outliers_iqr, sales_reports.REMOVE_OUTLIERS_IQR_SQL),
    "filter_options": (dashboard.filter_options, dashboard.FILTER_OPTIONS_SQL),
    "date_bounds": (dashboard.date_bounds, dashboard.DATE_BOUNDS_SQL),
    "dashboard_slice_kpis": (dashboard.dashboard_slice_kpis, dashboard.DASHBOARD_SLICE_KPIS_SQL),
    "slice_monthly_trend": (dashboard.slice_monthly_trend, dashboard.SLICE_MONTHLY_TREND_SQL),
    "slice_top_products": (dashboard.slice_top_products, dashboard.SLICE_TOP_PRODUCTS_SQL),
    "preview_rows": (dashboard.preview_rows, dashboard.PREVIEW_ROWS_SQL),
    "export_filtered_csv": (dashboard.export_filtered_csv, dashboard.EXPORT_FILTERED_CSV_SQL),
    "latest_line_version": (versions.latest_line_version, versions.LATEST_LINE_VERSION_SQL),
    "export_lag_profile": (versions.export_lag_profile, versions.EXPORT_LAG_PROFILE_SQL),
    "category_from_sku": (versions.category_from_sku, versions.CATEGORY_FROM_SKU_SQL),
    "revenue_restatement": (versions.revenue_restatement, versions.REVENUE_RESTATEMENT_SQL),
    "promotion_effectiveness": (versions.promotion_effectiveness, versions.PROMOTION_EFFECTIVENESS_SQL),
    "fill_missing_values": (cleaning_job.fill_missing_values, cleaning_job.FILL_MISSING_VALUES_SQL),
    "validate_order_lines": (cleaning_job.validate_order_lines, cleaning_job.VALIDATE_ORDER_LINES_SQL),
    "customer_cohorts": (segments.customer_cohorts, segments.CUSTOMER_COHORTS_SQL),
    "product_recommendations": (segments.product_recommendations, segments.PRODUCT_RECOMMENDATIONS_SQL),
    "cancellation_drivers": (planning.cancellation_drivers, planning.CANCELLATION_DRIVERS_SQL),
    "revenue_change_drivers": (planning.revenue_change_drivers, planning.REVENUE_CHANGE_DRIVERS_SQL),
    "product_bundles": (planning.product_bundles, planning.PRODUCT_BUNDLES_SQL),
    "stock_plan": (planning.stock_plan, planning.STOCK_PLAN_SQL),
    "sales_warehouse": (planning.sales_warehouse, planning.SALES_WAREHOUSE_SQL),
    "rfm_scores": (segments.rfm_scores, segments.RFM_SCORES_SQL),
    "rfm_segments": (segments.rfm_segments, segments.RFM_SEGMENTS_SQL),
    "product_features": (segments.product_features, segments.PRODUCT_FEATURES_SQL),
    "scale_features": (segments.scale_features, segments.SCALE_FEATURES_SQL),
    "forecast_linear": (segments.forecast_linear, segments.FORECAST_LINEAR_SQL),
    "revenue_moving_average": (segments.revenue_moving_average, segments.REVENUE_MOVING_AVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("by", ["sku", "category", "ship_state"])
def test_keyed_series_match_reference_sql(spark, odd_dir, by):
    assert_same(segments.forecast_linear(spark, odd_dir, by=by), segments._linear_sql(by), odd_dir)
    assert_same(segments.revenue_moving_average(spark, odd_dir, by=by), segments._moving_average_sql(by), odd_dir)
