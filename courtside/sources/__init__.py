"""Readers and writers for league tables."""

from courtside.sources.tables import LEAGUE_TABLES, read_league, read_table

__all__ = ["LEAGUE_TABLES", "read_league", "read_table"]
