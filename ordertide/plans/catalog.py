"""The named jobs of the library, by name, for tools and tests."""

from __future__ import annotations

from ordertide.plans import gold, lateness, layers, payments, progress, quality, repair, sales, topic, windows

JOBS = {
    "store_daily_summary": sales.store_daily_summary,
    "channel_revenue_by_window": sales.channel_revenue_by_window,
    "category_revenue_by_region": sales.category_revenue_by_region,
    "sales_rollup": sales.sales_rollup,
    "top_items_per_store_hour": sales.top_items_per_store_hour,
    "channel_pivot_by_store": sales.channel_pivot_by_store,
    "item_spikes": sales.item_spikes,
    "burst_peak_comparison": sales.burst_peak_comparison,
    "items_bought_together": sales.items_bought_together,
    "enriched_category_revenue_fresh": sales.enriched_category_revenue_fresh,
    "outlet_settlement": payments.outlet_settlement,
    "payment_method_mismatch": payments.payment_method_mismatch,
    "order_total_mismatch": payments.order_total_mismatch,
    "payment_amount_mismatch": payments.payment_amount_mismatch,
    "time_to_pay_by_store": payments.time_to_pay_by_store,
    "approx_time_to_pay_quantiles": payments.approx_time_to_pay_quantiles,
    "unpaid_orders_batch": payments.unpaid_orders_batch,
    "order_payment_status": payments.order_payment_status,
    "payment_retry_funnel": payments.payment_retry_funnel,
    "failed_payment_rate_by_window": payments.failed_payment_rate_by_window,
    "repeated_payment_failures": payments.repeated_payment_failures,
    "orphan_payments": payments.orphan_payments,
    "load_dimensions": layers.load_dimensions,
    "bronze_orders": layers.bronze_orders,
    "bronze_payments": layers.bronze_payments,
    "silver_order_lines": layers.silver_order_lines,
    "silver_payments": layers.silver_payments,
    "kafka_orders_bronze": layers.kafka_orders_bronze,
    "land_topics": layers.land_topics,
    "land_once": layers.land_once,
    "rate_limited_ingest": layers.rate_limited_ingest,
    "event_time_quarantine": layers.event_time_quarantine,
    "gold_store_revenue_tumbling": gold.gold_store_revenue_tumbling,
    "gold_store_revenue_sliding": gold.gold_store_revenue_sliding,
    "sliding_overcount_ratio": gold.sliding_overcount_ratio,
    "revenue_reconciliation": gold.revenue_reconciliation,
    "corrected_daily_revenue": gold.corrected_daily_revenue,
    "late_order_capture": gold.late_order_capture,
    "unpaid_orders_by_store_window": gold.unpaid_orders_by_store_window,
    "unpaid_stream_vs_batch": gold.unpaid_stream_vs_batch,
    "backfill_store_revenue": gold.backfill_store_revenue,
    "gold_enriched_order_lines": gold.gold_enriched_order_lines,
    "gold_enriched_fresh": gold.gold_enriched_fresh,
    "stale_dimension_lines": gold.stale_dimension_lines,
    "repair_stale_enrichment": repair.repair_stale_enrichment,
    "gold_unpaid_orders": gold.gold_unpaid_orders,
    "payment_matches": gold.payment_matches,
    "unpaid_detection_delay": gold.unpaid_detection_delay,
    "dedup_orders_unbounded": gold.dedup_orders_unbounded,
    "dedup_orders_bounded": gold.dedup_orders_bounded,
    "orphan_store_keys": quality.orphan_store_keys,
    "orphan_item_keys": quality.orphan_item_keys,
    "duplicate_impact": quality.duplicate_impact,
    "duplicate_origin": quality.duplicate_origin,
    "offset_gap_audit": quality.offset_gap_audit,
    "landing_file_stats": quality.landing_file_stats,
    "order_trace": quality.order_trace,
    "lateness_profile": lateness.lateness_profile,
    "lateness_by_channel": lateness.lateness_by_channel,
    "hop_latency": lateness.hop_latency,
    "landing_backlog": lateness.landing_backlog,
    "delay_for_loss": lateness.delay_for_loss,
    "scheduled_ingest": progress.scheduled_ingest,
    "outlet_board": progress.outlet_board,
    "customer_spend_daily": topic.customer_spend_daily,
    "customer_record_duplicates": topic.customer_record_duplicates,
    "top_customers_per_window": topic.top_customers_per_window,
    "approx_distinct_customers_by_window": topic.approx_distinct_customers_by_window,
    "customer_spend_tumbling": topic.customer_spend_tumbling,
    "customer_spend_sliding": topic.customer_spend_sliding,
    "running_order_count": windows.running_order_count,
    "running_distinct_orders": windows.running_distinct_orders,
    "tumbling_order_totals": windows.tumbling_order_totals,
    "sliding_order_totals": windows.sliding_order_totals,
    "window_results_union": windows.window_results_union,
    "window_membership": windows.window_membership,
}
