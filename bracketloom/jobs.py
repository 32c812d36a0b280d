"""Registry of jobs by name. Each job takes a SparkSession and an archive directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from bracketloom.analysis import (
    baselines,
    feature_checks,
    pythag_fit,
    ranking_systems,
    register,
    screening,
    source_checks,
    spellings,
)
from bracketloom.features import (
    box_scores,
    coaches,
    conferences,
    feature_sets,
    game_log,
    rank_lists,
    ranks,
    ratings,
    results,
    seeds,
    spine,
)
from bracketloom.ingest import catalog, loading, merges
from bracketloom.matchups import comparison, games
from bracketloom.models import (
    attribution,
    brackets,
    calibration,
    corrections,
    evaluation,
    forecast,
    gap_fills,
    learning_curve,
    new_season,
    permutation,
    points,
    revisions,
    selection,
    stacking,
    team_chances,
    tuning,
)
from bracketloom.plans import feature_files, full_build, matchup_files, store_refresh
from bracketloom.streaming import files as file_streams
from bracketloom.streaming import rankings as ranking_streams
from bracketloom.streaming import results as result_streams

JOB_GROUPS = {
    "Builds": (
        feature_files.stats_feature_set,
        feature_files.rank_feature_set,
        feature_files.combined_feature_set,
        feature_files.configured_feature_build,
        store_refresh.feature_store_refresh,
        full_build.full_build_run,
        matchup_files.stats_matchup_table,
        matchup_files.rank_matchup_table,
        matchup_files.model_input,
        matchup_files.prediction_input,
    ),
    "Features": (
        box_scores.season_totals,
        box_scores.season_rates,
        coaches.tourney_record,
        coaches.coach_tenure,
        coaches.prior_tourney_record,
        coaches.coach_features,
        conferences.conference_champions,
        conferences.major_conference_flags,
        feature_sets.corrected_features,
        game_log.team_game_sides,
        game_log.pregame_features,
        rank_lists.snapshot_calendar,
        rank_lists.rank_history,
        rank_lists.preseason_rank,
        rank_lists.rank_history_by_days,
        rank_lists.all_system_rank_history,
        ranks.current_rank_pivot,
        ranks.rank_trends,
        ranks.unranked_fill_by_season,
        ranks.rank_trend_by_seasons,
        ratings.opponent_adjusted_margin,
        results.close_game_rate,
        results.recent_form,
        results.points_allowed,
        results.opponent_features,
        seeds.seed_feature,
        spine.team_spine,
    ),
    "Matchups": (
        comparison.expected_score,
        games.labelled_games,
        games.candidate_pairs,
        games.all_matchups,
        games.team_matchup_history,
    ),
    "Deliveries": (
        catalog.source_catalog,
        catalog.source_column_types,
        catalog.source_type_conflicts,
        catalog.source_schema_drift,
        catalog.source_schema_check,
        loading.game_files_load,
        loading.ranking_files_load,
        loading.coach_files_load,
        loading.bracket_files_load,
        loading.team_files_load,
        loading.game_files_rejects,
        merges.stage_upsert_games,
        merges.ranking_corrections_merge,
        merges.points_allowed_refresh,
    ),
    "Streams": (
        file_streams.stream_game_files,
        ranking_streams.stream_latest_ranks,
        ranking_streams.stream_weekly_consensus,
        result_streams.stream_season_totals,
        result_streams.stream_recent_form,
        result_streams.stream_game_upsert,
        result_streams.stream_labelled_matchups,
    ),
    "Reports": (
        baselines.baseline_log_loss,
        baselines.seed_matchup_win_rates,
        baselines.expected_score_backtest,
        feature_checks.feature_file_profile,
        feature_checks.pythag_outliers,
        feature_checks.teams_per_season,
        feature_checks.feature_fill_audit,
        feature_checks.multiplied_feature_keys,
        pythag_fit.pythag_exponent_fit,
        ranking_systems.ranking_system_profile,
        ranking_systems.prior_delivery_profile,
        ranking_systems.final_day_coverage,
        ranking_systems.rank_pivot_completeness,
        ranking_systems.ranking_system_accuracy,
        ranking_systems.ranking_system_agreement,
        ranking_systems.approx_rank_quantiles,
        ranking_systems.approx_system_coverage,
        register.team_lookup,
        spellings.team_name_matching,
        screening.feature_label_correlation,
        screening.feature_redundancy,
        screening.approx_matchup_profile,
        source_checks.box_score_reconciliation,
        source_checks.team_reference_check,
    ),
    "Models": (
        attribution.feature_attribution,
        evaluation.win_model_holdout,
        evaluation.season_backtest,
        forecast.candidate_predictions,
        forecast.saved_model_scoring,
        team_chances.team_prediction_lookup,
        revisions.forecast_revision,
        new_season.new_season_forecast,
        brackets.title_odds,
        points.log_points_regression,
        selection.feature_importance,
        selection.top_feature_refit,
        selection.top_feature_cover,
        selection.importance_threshold_sweep,
        stacking.stacked_win_model,
        tuning.win_model_tuning,
        learning_curve.full_size_win_model,
        gap_fills.fitted_gap_fills,
        calibration.calibrated_predictions,
        corrections.calibration_choice,
        permutation.permutation_importance,
        permutation.source_importance,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}


def get_job_summary(job: Callable) -> str:
    """Return the first line of the job's docstring as its summary."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")
