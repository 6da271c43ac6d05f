"""Registry of the reports and jobs that the CLI exposes by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartilha.analytics import (
    dashboards,
    disclosure,
    distributions,
    inequality,
    progress,
    sampling,
    sketches,
    targets,
)
from cartilha.models import (
    backtest,
    classifiers,
    forecast,
    grouping,
    outlook,
    regression,
    schools,
)
from cartilha.plans import bronze, extra_sittings, gold, history
from cartilha.quality import duplicates, gates, profiles, reconciliation
from cartilha.streaming import jobs


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


# Reports read from either a lake or a directory of extracts.
REPORTS = _index_by_name(
    gold.gold_municipality,
    gold.gold_state,
    gold.gold_evolution,
    gold.gold_network,
    bronze.year_census,
    duplicates.silver_duplicate_examples,
    duplicates.student_key_conflicts,
    duplicates.gold_fanout_audit,
    duplicates.state_label_conflicts,
    profiles.source_column_profile,
    profiles.source_coverage_audit,
    profiles.cleaning_losses,
    profiles.reporting_completeness,
    profiles.classify_scores,
    reconciliation.official_reconciliation,
    dashboards.national_target_tracking,
    dashboards.indicator_rollup,
    dashboards.school_scorecard,
    dashboards.participation_rates,
    disclosure.small_cell_suppression,
    progress.risk_transitions,
    progress.significant_changes,
    progress.batch_stream_series,
    progress.state_change_split,
    progress.comparable_areas,
    targets.priority_municipalities,
    targets.horizon_scenarios,
    targets.target_trajectory,
    targets.equalization_floor,
    targets.target_revisions,
    inequality.state_inequality,
    inequality.spread_extremes,
    inequality.network_gap,
    inequality.score_variance_split,
    inequality.school_outliers,
    distributions.proficiency_levels,
    distributions.cutoff_sensitivity,
    distributions.cutoff_bunching,
    distributions.municipal_score_percentiles,
    distributions.student_percentile_rank,
    sketches.approx_score_quantiles,
    sketches.approx_distinct_rollup,
    sampling.stratified_audit_sample,
    sampling.bootstrap_rate_errors,
    sampling.absence_raking,
    schools.shrunken_school_means,
    regression.rate_regression,
    regression.rate_model_cross_validation,
    forecast.rate_forecast_holdout,
    forecast.rate_factor_contributions,
    backtest.forecast_backtest,
    classifiers.risk_classifier,
    classifiers.student_literacy_model,
    grouping.vulnerability_clusters,
    grouping.vulnerability_cluster_count,
    grouping.peer_municipalities,
    outlook.target_outlook,
)

# Jobs that inspect or load supplementary deliveries, which arrive as extracts.
DELIVERY_JOBS = _index_by_name(
    extra_sittings.load_student_files,
    extra_sittings.student_file_report,
    extra_sittings.student_file_schemas,
    bronze.stacked_student_deliveries,
    history.student_result_history,
    reconciliation.delivery_diff,
    gates.missing_outcome_gate,
    gates.join_guard,
)

STREAM_JOBS = _index_by_name(
    jobs.bronze_stream_ingest,
    jobs.decode_event_messages,
    jobs.stream_full_run,
    jobs.stream_deduplicate,
    jobs.stream_validate_events,
    jobs.stream_into_silver,
    jobs.stream_latest_result,
    jobs.stream_municipal_scorecard,
    jobs.stream_risk_alerts,
    jobs.stream_rescore_pairs,
    jobs.stream_daily_windows,
    jobs.stream_sliding_week,
    jobs.stream_school_sessions,
    jobs.stream_approx_coverage,
)
