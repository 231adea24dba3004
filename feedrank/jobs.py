"""Registry of the runnable jobs: name -> function of (spark, tables folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedrank.plans import eval_jobs, incremental, line_jobs, log_jobs, model_jobs, score_jobs
from feedrank.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (log_jobs, line_jobs, score_jobs, eval_jobs, model_jobs, incremental, streaming_jobs)

_NAMES = (
    "import_implicit_ratings", "resolve_log_interactions", "rejected_log_rows", "rejected_log_summary",
    "duplicate_log_rows", "late_log_rows", "log_day_counts", "item_interaction_counts", "approx_item_reach",
    "user_activity_summary", "relevant_items", "candidate_pairs", "kfold_assignment",
    "parse_rating_lines", "rejected_rating_lines", "train_on_rating_files",
    "dedupe_rank_requests", "lookup_stored_scores", "score_requested_pairs", "resolve_request_scores",
    "rerank_search_results", "rerank_strict", "flag_known_users", "select_score_cohort",
    "precompute_cohort_scores", "request_tier_summary", "rerank_impact_daily", "factor_length_audit",
    "stale_score_audit", "orphan_stored_scores", "writeback_conflicts", "merge_score_writebacks",
    "rerank_write_back", "refresh_score_table", "rerank_lift_from_visits",
    "top_k_items_from_factors", "approx_top_k_recommendations", "approx_top_k_recall_report", "ndcg_given_factors", "ndcg_per_user",
    "recommendations_with_truth", "fold_ndcg_given_factors", "sampled_ndcg_estimate", "model_coverage",
    "train_als_implicit", "train_and_publish_factors", "train_publish_and_rerank", "predict_request_scores_from_model",
    "recommend_top_k_from_model", "tune_als_by_ndcg", "save_and_reload_tuned_model", "tuning_summary", "refit_best_and_publish",
    "promote_tuned_model", "fold_in_new_users", "backtest_model_by_week", "compare_trained_with_published",
    "rolling_active_users", "score_drift_between_versions", "position_bias_from_visits", "rerank_lift_corrected_for_position",
    "explain_recommendations", "related_items_from_visits", "rerank_unknown_users_by_visits",
    "daily_incremental_ratings",
    "stream_implicit_ratings", "stream_parse_rating_lines", "stream_rank_requests", "stream_score_writebacks",
)


def available() -> dict[str, Job]:
    """Every job by name."""
    out: dict[str, Job] = {}
    for name in _NAMES:
        for module in _MODULES:
            fn = getattr(module, name, None)
            if fn is not None:
                out[name] = fn
                break
    return out
