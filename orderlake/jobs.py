"""Registry of batch jobs, keyed by name. Each takes `(spark, data_dir)` and returns a DataFrame."""

from __future__ import annotations

from orderlake.assistant import answers, drafting, replies, usage
from orderlake.models import forecast, locations, predictors, wording
from orderlake.plans import dimensions, gold, members, reprocessing, silver, star
from orderlake.quality import files, notes, orders, quarantine, trends
from orderlake.reports import delays, demand, estimates, service

JOBS = {
    job.__name__: job
    for job in (
        silver.segment_records,
        silver.extract_order_fields,
        silver.extract_fields_widened,
        silver.silver_orders,
        silver.silver_sql_scan,
        dimensions.dim_date,
        dimensions.dim_location,
        dimensions.dim_vehicle,
        dimensions.dim_transport,
        dimensions.dimension_upsert,
        star.fact_orders,
        star.star_schema_refresh,
        gold.order_summary_kpis,
        gold.brand_performance,
        reprocessing.reprocess_with_new_patterns,
        members.merge_location_members,
        files.file_load_reconciliation,
        files.record_numbering_breaks,
        files.split_merged_records,
        files.duplicate_records,
        files.record_line_lineage,
        files.identical_files,
        files.resent_file_changes,
        quarantine.quarantine_rejected_orders,
        quarantine.recover_rejected_orders,
        notes.extraction_coverage,
        notes.ambiguous_field_matches,
        notes.unmatched_wording,
        notes.review_sample,
        orders.order_rule_violations,
        orders.order_column_profile,
        orders.star_integrity_audit,
        trends.monthly_load_lag,
        trends.monthly_mix_drift,
        delays.highest_delay_dates,
        delays.monthly_avg_delay,
        delays.rolling_late_rate,
        delays.delay_outliers,
        delays.release_check_impact,
        delays.delay_attribution,
        service.transport_performance,
        service.location_kpi_rollup,
        service.star_quarterly_report,
        service.rating_by_delay,
        service.open_order_backlog,
        demand.top_models_per_country,
        demand.brand_share_trend,
        estimates.approx_dimension_sizes,
        estimates.approx_duration_quantiles,
        estimates.approx_frequent_locations,
        replies.unwrap_model_responses,
        replies.extract_reply_sql,
        usage.allowlist_bypass_audit,
        usage.sql_column_usage,
        usage.statement_shape_counts,
        usage.question_sql_cache,
        drafting.generate_sql_for_questions,
        answers.answer_saved_questions,
        answers.question_outcome_log,
        predictors.late_delivery_risk,
        predictors.delivery_duration_estimate,
        predictors.missing_rating_estimate,
        forecast.brand_demand_forecast,
        locations.city_spelling_clusters,
        locations.location_service_segments,
        wording.recover_transport_mode,
    )
}
