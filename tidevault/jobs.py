"""Registry of CLI jobs by subject. Each job takes a SparkSession as its first argument and returns a DataFrame."""

from __future__ import annotations

from tidevault.cdc import (
    audit,
    capture,
    changes,
    lake,
    log_compaction,
    offsets,
    profiling,
    quarantine,
    replica,
)
from tidevault.marts import (
    cohorts,
    customers,
    deliveries,
    logistics,
    orders,
    purchases,
    sales,
    sketches,
)
from tidevault.ml import delays, demand, recommendations, repeat_purchases, segments
from tidevault.plans import maintenance, warehouse
from tidevault.quality import extracts, key_spread, reconciliation, vault_checks
from tidevault.streaming import cohorts as live_cohorts
from tidevault.streaming import dispatches, ingest, scans, throughput
from tidevault.streaming import purchases as live_purchases
from tidevault.vault import (
    bare_deletes,
    bulk,
    fingerprints,
    lifecycle,
    loads,
    migration,
    query_tables,
    replay,
)

JOBS_BY_SUBJECT = {
    "Running the warehouse": (
        warehouse.warehouse_end_to_end,
        ingest.lake_ingest_stream,
        ingest.vault_load_stream,
        ingest.vault_seed_then_stream,
        ingest.cdc_offset_progress,
        maintenance.load_staging,
        maintenance.load_source_systems,
        maintenance.add_vault_tables,
        replay.replay_quarantine,
        maintenance.compact_lake_days,
        maintenance.compact_tables,
        maintenance.publish_tables,
        maintenance.query_store,
    ),
    "The change log": (
        changes.cdc_route_to_tables,
        quarantine.cdc_quarantine,
        offsets.cdc_offset_gaps,
        profiling.cdc_normalize_times,
        profiling.cdc_decode_decimals,
        profiling.cdc_parent_resolution,
        profiling.cdc_schema_drift,
        audit.cdc_late_changes,
        audit.cdc_changed_fields,
        capture.snapshot_diff_changelog,
        capture.snapshot_to_messages,
        replica.cdc_merge_into_extract,
        log_compaction.cdc_log_compaction,
        lake.lake_daily_activity,
    ),
    "The vault": (
        loads.vault_load_any_config,
        loads.vault_load_lean_history,
        bulk.vault_bulk_load,
        loads.hub_load,
        loads.link_load,
        loads.sat_order_scd2,
        loads.sat_order_item_versions,
        loads.sat_product_tracked,
        loads.sat_movement_history,
        loads.sat_multi_source,
        migration.migrate_satellite,
        bare_deletes.vault_resolve_deletes,
        lifecycle.sat_event_time_restate,
        lifecycle.link_effectivity,
        lifecycle.vault_delete_tracking,
        lifecycle.hub_stub_report,
        query_tables.sat_current_state,
        query_tables.order_backlog_daily,
        query_tables.vault_point_in_time,
        query_tables.vault_order_bridge,
        fingerprints.hash_diff_array,
        fingerprints.sat_typed_hash,
        fingerprints.sat_loader_hash_diff,
    ),
    "Marts and reports": (
        purchases.purchase_mart_refresh,
        deliveries.load_business_date,
        deliveries.delivery_mart_daily,
        deliveries.delivery_mart_backfill,
        deliveries.delivery_mart_stale_dates,
        deliveries.delivery_rolling_week,
        cohorts.cohort_analysis,
        cohorts.cohort_period_revenue,
        cohorts.publish_cohort_view,
        sales.purchase_rollup,
        sales.purchase_top_products,
        sales.products_bought_together,
        orders.order_fulfilment_facts,
        orders.order_status_durations,
        orders.order_line_price_as_of,
        customers.customer_dimension,
        customers.customer_identity_groups,
        logistics.shipment_route_summary,
        logistics.logistics_fastest_routes,
        logistics.pickup_point_occupancy,
        sketches.approx_distinct_customers,
        sketches.approx_processing_quantiles,
    ),
    "Live reports": (
        throughput.stream_topic_throughput,
        dispatches.stream_order_dispatch_match,
        live_purchases.stream_purchase_totals,
        live_cohorts.stream_cohort_retention,
        scans.stream_stalled_shipments,
        scans.stream_region_scan_load,
    ),
    "Data quality": (
        reconciliation.ingest_reconciliation,
        reconciliation.reconcile_store,
        reconciliation.reconcile_extract_with_log,
        vault_checks.check_vault,
        vault_checks.dq_link_cardinality,
        vault_checks.dq_sat_content_repeats,
        purchases.dq_purchase_mart_rules,
        extracts.dq_duplicate_keys,
        extracts.dq_orphans,
        extracts.dq_nulls,
        extracts.dq_order_totals,
        extracts.dq_status_chain,
        key_spread.hash_key_audit,
        key_spread.approx_hot_keys,
    ),
    "Models": (
        delays.delivery_delay_model,
        repeat_purchases.repeat_purchase_model,
        segments.customer_segments,
        demand.demand_forecast,
        recommendations.product_recommendations,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
