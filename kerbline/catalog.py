"""Registry of jobs by name. Each job takes a session and a source, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbline.analyses import corridors, drilldowns, hotspots, road_users
from kerbline.dashboard import datasets, measures, pages
from kerbline.models import injury_risk, severity_odds, shortfall
from kerbline.plans import (
    amendments,
    analysis_batch,
    audits,
    csv_load,
    full_load,
    ingest,
    rebuilds,
    refresh,
    snapshots,
)
from kerbline.profiling import (
    columns,
    conflicts,
    coverage,
    crashes,
    inventory,
    keys,
    positions,
)
from kerbline.quality import reconciliation, report
from kerbline.reports import lga, views
from kerbline.sources import landing
from kerbline.streaming import crash_runs, node_dedup, person_match, validation

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "ingest": (
        ingest.landing_manifest,
        landing.schema_drift_check,
        ingest.csv_staging_load,
        ingest.stage_csv_snapshot,
        ingest.population_load,
    ),
    "profiling": (
        inventory.raw_file_inventory,
        columns.raw_column_profile,
        columns.raw_value_frequencies,
        columns.approx_column_cardinality,
        keys.raw_candidate_keys,
        coverage.child_table_coverage,
        crashes.crash_field_histograms,
        crashes.raw_consistency_counts,
        conflicts.node_conflict_profile,
        conflicts.multi_valued_condition_profile,
        positions.location_source_agreement,
        positions.coordinate_profile,
    ),
    "loading": (
        full_load.warehouse_full_load,
        csv_load.csv_warehouse_load,
        csv_load.load_provenance,
        refresh.incremental_star_refresh,
        amendments.crash_amendment_upsert,
        rebuilds.code_lookups,
        rebuilds.core_node,
        rebuilds.core_crash,
        rebuilds.core_vehicle,
        rebuilds.core_person,
        rebuilds.core_crash_conditions,
        rebuilds.dim_date,
        rebuilds.dim_location,
        rebuilds.dim_coded_attributes,
        rebuilds.dim_speed_zone,
        rebuilds.dim_weather,
        rebuilds.dim_road_surface,
        rebuilds.dim_road_user_type,
        rebuilds.dim_person_demographic,
        rebuilds.dim_vehicle_type,
        rebuilds.fact_crash,
        rebuilds.fact_vehicle,
        rebuilds.fact_person,
    ),
    "quality": (
        audits.crash_rule_results,
        audits.detail_rule_results,
        audits.core_flag_results,
        audits.crash_quality_flags,
        audits.rejected_records,
        audits.constraint_audit,
        audits.quality_report_summary,
        report.quality_report_reconciliation,
        report.quality_report_missing_values,
        reconciliation.warehouse_reconciliation,
        reconciliation.warehouse_invariants,
        reconciliation.lga_count_reconciliation,
    ),
    "analyses": (
        analysis_batch.analysis_batch_publish,
        *(analysis.answer for analysis in analysis_batch.ANALYSES),
        road_users.harm_to_others_matrix,
        hotspots.approx_recurrence_quantiles,
        corridors.road_corridor_clusters,
        drilldowns.location_crash_history,
        drilldowns.lga_month_drilldown,
        drilldowns.recent_fatal_crashes,
        drilldowns.road_name_search,
        drilldowns.ksi_crash_count,
    ),
    "reports": (
        *views.VIEWS,
        snapshots.hotspot_snapshot_refresh,
        snapshots.top_hotspots,
        lga.lga_report_choices,
        lga.lga_monthly_report,
        lga.lga_report_year_summary,
        lga.lga_report_top_locations,
    ),
    "dashboard": (
        measures.ad_hoc_measure_query,
        pages.dashboard_visual,
        pages.dashboard_publish,
        pages.dashboard_model_check,
        datasets.dashboard_overview_kpis,
        datasets.dashboard_slicer_cube,
        datasets.cross_fact_risk_measures,
        datasets.lga_ksi_rates,
        datasets.deaths_target_path,
        datasets.crash_map_points,
        datasets.weekday_hour_heatmap,
    ),
    "models": (
        severity_odds.adjusted_severity_odds,
        injury_risk.person_injury_risk_model,
        injury_risk.score_with_stored_model,
        shortfall.reporting_shortfall_forecast,
    ),
    "streaming": (
        validation.stream_crash_validation,
        node_dedup.stream_node_dedup,
        person_match.stream_crash_person_match,
        crash_runs.stream_location_crash_runs,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
