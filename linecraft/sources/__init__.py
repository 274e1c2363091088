"""Declared schemas and readers for the schedule, play feed and team tables."""

from linecraft.sources.schemas import GAMES, PLAYS, TEAMS, TEAM_ALIASES
from linecraft.sources.tables import Tables, read_table

__all__ = ["GAMES", "PLAYS", "TEAMS", "TEAM_ALIASES", "Tables", "read_table"]
