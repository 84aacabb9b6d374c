"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from courtside.functions.columns import (
    DURATION_PATTERN, PLAIN_DECIMAL_PATTERN, duration_seconds, game_date, name_key, numeric_text, result_code,
    season_slug, season_start, strip_name_comma,
)
from courtside.functions.rounding import round_ratio

__all__ = [
    "DURATION_PATTERN", "PLAIN_DECIMAL_PATTERN",
    "duration_seconds", "game_date", "name_key", "numeric_text", "result_code",
    "season_slug", "season_start", "strip_name_comma", "round_ratio",
]
