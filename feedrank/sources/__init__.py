"""Readers for the service's tables and writers for published versions."""

from feedrank.sources.tables import (
    SCHEMAS,
    read_access_log,
    read_item_factors,
    read_log_lines,
    read_rank_requests,
    read_score_writebacks,
    read_stored_scores,
    read_table,
    read_text_lines,
    read_tuning_grid,
    read_user_factors,
    table_path,
)
from feedrank.sources.versioned import (
    latest_version,
    publish_version,
    read_published,
    run_folder,
)

__all__ = [
    "SCHEMAS",
    "read_access_log",
    "read_item_factors",
    "read_log_lines",
    "read_rank_requests",
    "read_score_writebacks",
    "read_stored_scores",
    "read_table",
    "read_text_lines",
    "read_tuning_grid",
    "read_user_factors",
    "table_path",
    "latest_version",
    "publish_version",
    "read_published",
    "run_folder",
]
