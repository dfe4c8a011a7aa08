"""Job registry, by topic and by name. Each job takes a SparkSession and a source directory and returns a DataFrame."""

from merchflow.plans.catalogue import cleaning, depot_files, products
from merchflow.plans.history import (
    archive,
    backfill,
    changes,
    counters,
    relinks,
    trends,
)
from merchflow.plans.models import forecast, price_estimate, segments
from merchflow.plans.monthly import runs, stages
from merchflow.plans.quality import controls, duplicates, links, monitoring
from merchflow.plans.reports import costs, leaders, prices, revenue, stock
from merchflow.plans.updates import live_revenue, price_in_force, upserts
from merchflow.streaming import catalogue, kpis, messages, stockouts

JOBS_BY_TOPIC = {
    "Monthly close": (
        runs.monthly_close,
        stages.load_staging,
        stages.clean_sources,
        stages.merge_and_compute_revenue,
        stages.segment_by_price_zscore,
        stages.export_deliverables,
        stages.export_revenue_report,
        stages.export_segment_files,
        stages.verify_outputs,
        runs.stop_on_failed_check,
        runs.resume_after_stop,
        runs.recover_failed_close,
        runs.required_tables_check,
    ),
    "Catalogue": (
        cleaning.inspect_sources,
        cleaning.clean_master,
        cleaning.clean_bridge,
        cleaning.listing_with_sku,
        cleaning.clean_listing,
        products.merge_products,
        depot_files.ingest_erp_files,
        depot_files.erp_file_verdicts,
        depot_files.screen_text_delivery,
        depot_files.depot_discrepancies,
    ),
    "Reports": (
        revenue.total_revenue,
        leaders.top_revenue_products,
        revenue.revenue_by_segment,
        revenue.revenue_concentration,
        revenue.revenue_by_colour_and_vintage,
        prices.price_statistics,
        leaders.top_premium_products,
        prices.premium_threshold_sweep,
        prices.zscore_by_listing_year,
        prices.price_outliers_iqr,
        prices.audit_sample,
        stock.stock_value_rollup,
        stock.stock_cover,
        stock.stock_conflicts,
        costs.gross_margin_by_segment,
        costs.stock_roll_forward,
        costs.cost_pass_through,
    ),
    "Data quality": (
        controls.quality_check_report,
        controls.key_uniqueness_report,
        controls.suspect_revenue_rows,
        duplicates.dropped_rows_audit,
        duplicates.conflicting_duplicates,
        duplicates.duplicate_title_listings,
        links.product_match_status,
        links.orphan_listings,
        links.sales_reconciliation,
        links.shared_web_ids,
        links.near_miss_links,
        links.linked_identifier_groups,
        monitoring.source_drift,
        monitoring.approx_key_profile,
        monitoring.approx_price_quantiles,
        monitoring.approx_heavy_skus,
    ),
    "History": (
        archive.archive_extracts,
        backfill.backfill_monthly_kpis,
        backfill.monthly_release_gate,
        backfill.quarantine_shared_skus,
        backfill.append_history_month,
        changes.master_changes_since_archive,
        changes.price_history,
        changes.mistyped_prices,
        relinks.bridge_relinks,
        relinks.bridge_paste_shifts,
        counters.monthly_sales_revenue,
        counters.sales_counter_falls,
        trends.revenue_change_breakdown,
        trends.segment_migration,
    ),
    "Updates from the change feeds": (
        upserts.upsert_master,
        upserts.upsert_listing,
        live_revenue.refresh_revenue,
        price_in_force.sales_at_price_in_force,
    ),
    "Streams": (
        catalogue.stream_ingest_erp_files,
        catalogue.stream_clean_listing,
        messages.stream_land_changes,
        messages.stream_feed_quality,
        messages.stream_premium_alerts,
        kpis.stream_live_kpis,
        stockouts.stream_stockout_periods,
    ),
    "Models": (
        segments.iterated_premium_zscore,
        segments.price_tiers,
        price_estimate.estimate_price_from_listing,
        forecast.forecast_sku_sales,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
