"""Registry of built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

from hireloom.audits import freshness, integrity, landing, loading
from hireloom.models import forecast, identity, rejection, titles
from hireloom.plans import (
    compaction,
    journal,
    loads,
    records,
    refresh,
    repairs,
    retention,
    staging,
)
from hireloom.reports import applications, export, recruiting, sourcing
from hireloom.streaming import logs, monitors, upserts

_ALL_JOBS = (
    loads.sync_full,
    loads.sync_dimensions,
    loads.sync_facts,
    loads.sync_applications,
    loads.incremental_sync,
    loads.sync_jobs,
    loads.sync_candidates,
    loads.sync_stages,
    loads.sync_activities,
    loads.first_load,
    loads.partial_refresh,
    loads.sync_restart,
    loads.sync_all_fields,
    loads.sync_after_exception,
    loads.target_evolution,
    journal.load_journal,
    refresh.refresh_all,
    refresh.merge_upsert,
    refresh.merge_narrow_view,
    refresh.key_match,
    repairs.sync_run_by_run,
    repairs.full_reload,
    repairs.target_cleanup,
    compaction.target_compaction,
    retention.candidate_retention,
    staging.stage_applications,
    staging.stage_then_refresh,
    staging.staging_reset,
    staging.staging_append,
    staging.staging_overwrite,
    staging.default_columns,
    staging.align_columns,
    staging.staging_view,
    staging.distinct_rows,
    records.paged_scan,
    records.tolerant_scan,
    records.link_fetch,
    records.page_limit,
    records.json_flatten,
    records.relationship_keys,
    records.activity_expand,
    records.latest_activity,
    records.updated_order,
    landing.has_relationship,
    landing.run_log,
    landing.scan_completeness,
    landing.schema_drift,
    landing.fetch_health,
    landing.approx_landing_delay,
    loading.active_sources,
    loading.incremental_filter,
    loading.outstanding_requests,
    freshness.high_water_mark,
    freshness.source_freshness,
    freshness.missed_updates,
    freshness.vanished_dimensions,
    integrity.orphan_references,
    integrity.merge_change_feed,
    integrity.column_profile,
    applications.application_report,
    applications.job_lookup,
    applications.candidate_lookup,
    applications.falsy_to_blank,
    applications.candidate_names,
    applications.application_history,
    applications.application_wide_report,
    export.candidate_export,
    recruiting.recruiting_funnel,
    recruiting.open_applications_daily,
    recruiting.stage_transitions,
    recruiting.top_reject_reasons,
    recruiting.recruiter_backlog,
    recruiting.time_to_hire,
    sourcing.referring_site_monthly,
    sourcing.approx_distinct_applicants,
    sourcing.frequent_referring_sites,
    identity.candidate_identity_clusters,
    rejection.rejection_model,
    forecast.application_forecast,
    titles.job_title_families,
    upserts.stream_sync,
    upserts.stream_latest_activity,
    logs.stream_version_log,
    logs.stream_stage_join,
    monitors.stream_landing_monitor,
    monitors.stream_failure_bursts,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
