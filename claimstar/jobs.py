"""Job registry. Each job takes a SparkSession and the input table directory, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimstar.plans.analysis import (
    estimates,
    models,
    networks,
    payment_controls,
    reserving,
    summaries,
    timelines,
)
from claimstar.plans.loading import (
    batches,
    conversion,
    corrections,
    database,
    dimensions,
    extracts,
    files,
)
from claimstar.plans.quality import cleansing, consistency, insured, profiling
from claimstar.plans.quality import files as file_checks
from claimstar.sources.layouts import CLOSURES, OPENINGS, PAYMENTS, REOPENINGS
from claimstar.streaming import covers, loading, payments
from claimstar.streaming.runtime import StreamJob

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "Loading the star": [
        extracts.star_load_extracts,
        extracts.star_load_aliased,
        extracts.star_load_incremental,
        extracts.fact_conflict_dedup,
        extracts.star_key_audit,
        files.star_load_folder,
        files.star_load_strict,
        files.flat_file_failures,
        batches.star_load_atomic,
        batches.star_load_restart,
        database.star_load_database,
    ],
    "Dimensions and corrections": [
        dimensions.dim_date_build,
        dimensions.dim_assure_upsert,
        dimensions.dim_intermediaire_upsert,
        dimensions.foreign_key_lookup,
        dimensions.agent_name_history,
        corrections.unknown_policy_backfill,
        corrections.delivery_withdrawal,
        corrections.insured_member_merge,
        corrections.opening_snapshot_merge,
    ],
    "Converting and generating": [
        conversion.workbook_to_csv,
        conversion.workbook_files_to_csv,
        conversion.workbook_to_star,
        conversion.csv_export_round_trip,
        conversion.synthetic_extracts,
        conversion.duplicate_injection,
    ],
    "Checking files": [
        file_checks.extract_read_check,
        file_checks.csv_folder_scan,
        file_checks.header_drift_report,
        file_checks.header_rule_comparison,
    ],
    "Cleaning and checking extracts": [
        cleansing.combined_extracts,
        cleansing.extract_accent_folding,
        cleansing.extract_deduplicate,
        cleansing.invalid_value_quarantine,
        profiling.extract_column_profile,
        profiling.date_rule_comparison,
        profiling.date_format_guessing,
        profiling.branch_date_guessing,
        profiling.load_audit_counts,
        profiling.late_arrival_report,
        consistency.claim_attribute_conflicts,
        consistency.orphan_covers,
        consistency.claim_date_checks,
        consistency.payment_reconciliation,
        insured.accent_fold_merges,
        insured.insured_near_duplicates,
    ],
    "Reports": [
        summaries.calendar_rollup,
        summaries.cover_channel_cube,
        summaries.top_agents_by_year,
        summaries.place_weekday_profile,
        summaries.policy_cost_concentration,
        summaries.closure_reason_shares,
        timelines.settlement_delays,
        timelines.policy_claim_history,
        timelines.claim_lifecycle,
        timelines.reopening_last_closure,
        timelines.open_backlog_daily,
        timelines.time_to_close_curve,
        reserving.payment_triangle,
        reserving.chain_ladder_ultimates,
        reserving.reserve_overruns,
        payment_controls.double_payments,
        payment_controls.payment_outliers,
        payment_controls.payment_audit_sample,
    ],
    "Networks, estimates and models": [
        networks.policy_link_clusters,
        networks.fraud_link_distance,
        networks.payee_network_rank,
        estimates.approx_dimension_sizes,
        estimates.approx_payment_quantiles,
        estimates.approx_hot_keys,
        models.fraud_score_model,
        models.claim_cost_model,
        models.reopening_risk_model,
        models.agent_segments,
    ],
    "Streams, replayed from the tables": [
        loading.stream_star_load,
        loading.stream_folder_ingest,
        payments.stream_payment_dedup,
        payments.stream_agent_weekly_payments,
        covers.stream_cover_status,
        covers.stream_payments_after_closure,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for area in JOBS_BY_AREA.values() for job in area
}

# The jobs that run on live streams, each with the extracts that it reads.
STREAMS: dict[str, tuple[StreamJob, list[str]]] = {
    "star-load": (loading.start_star_load, [CLOSURES, OPENINGS, PAYMENTS, REOPENINGS]),
    "payment-dedup": (payments.start_payment_dedup, [PAYMENTS]),
    "weekly-payments": (payments.start_weekly_payments, [PAYMENTS]),
    "cover-status": (covers.start_cover_status, [CLOSURES, OPENINGS, REOPENINGS]),
    "closure-alerts": (covers.start_closure_alerts, [CLOSURES, PAYMENTS]),
}
