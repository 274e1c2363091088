"""linecraft: point-spread analytics on Spark.

The library turns a raw American-football play feed and a betting schedule into
per-team efficiency totals, point-in-time trailing rates, weekly ranks and one
modelling row per matchup; fits and tunes regressions of the market line on
those ranks; and backtests the resulting picks against the spread.

Subpackages:
  sources    declared schemas and readers for the input tables
  functions  column expressions (team codes, cover and pick rules, missing tests)
  operators  DataFrame -> DataFrame building blocks
  plans      named jobs composed from the operators, one per report or table
  streaming  Structured Streaming versions of the ingest and totals jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
