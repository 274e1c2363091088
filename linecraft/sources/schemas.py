"""Declared schemas of the input tables.

Reading with a declared schema keeps the column types stable whatever the
files say, and lets the Parquet reader skip schema inference.
"""

from pyspark.sql import types as T

GAMES = T.StructType([
    T.StructField("game_id", T.StringType(), False),
    T.StructField("season", T.IntegerType(), False),
    T.StructField("game_type", T.StringType(), False),
    T.StructField("week", T.IntegerType(), False),
    T.StructField("gameday", T.StringType(), False),
    T.StructField("weekday", T.StringType(), False),
    T.StructField("gametime", T.StringType(), False),
    T.StructField("away_team", T.StringType(), False),
    T.StructField("away_score", T.IntegerType(), True),
    T.StructField("home_team", T.StringType(), False),
    T.StructField("home_score", T.IntegerType(), True),
    T.StructField("result", T.IntegerType(), True),
    T.StructField("spread_line", T.DoubleType(), True),
    T.StructField("total_line", T.DoubleType(), True),
    T.StructField("div_game", T.IntegerType(), False),
    T.StructField("roof", T.StringType(), True),
    T.StructField("surface", T.StringType(), True),
    T.StructField("away_coach", T.StringType(), True),
    T.StructField("home_coach", T.StringType(), True),
    T.StructField("stadium", T.StringType(), True),
])

PLAYS = T.StructType([
    T.StructField("game_id", T.StringType(), False),
    T.StructField("play_id", T.LongType(), False),
    T.StructField("season", T.IntegerType(), False),
    T.StructField("week", T.IntegerType(), False),
    T.StructField("season_type", T.StringType(), False),
    T.StructField("posteam", T.StringType(), True),
    T.StructField("defteam", T.StringType(), True),
    T.StructField("qtr", T.IntegerType(), False),
    T.StructField("down", T.IntegerType(), True),
    T.StructField("ydstogo", T.IntegerType(), True),
    T.StructField("yardline_100", T.IntegerType(), True),
    T.StructField("play_type", T.StringType(), True),
    T.StructField("rush", T.IntegerType(), False),
    T.StructField("pass", T.IntegerType(), False),
    T.StructField("yards_gained", T.IntegerType(), True),
    T.StructField("epa", T.DoubleType(), True),
    T.StructField("desc", T.StringType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
])

TEAMS = T.StructType([
    T.StructField("team_abbr", T.StringType(), False),
    T.StructField("team_name", T.StringType(), False),
    T.StructField("team_nick", T.StringType(), False),
    T.StructField("team_conf", T.StringType(), False),
    T.StructField("team_division", T.StringType(), True),
    T.StructField("first_season", T.IntegerType(), False),
    T.StructField("team_color", T.StringType(), True),
])

TEAM_ALIASES = T.StructType([
    T.StructField("alias", T.StringType(), False),
    T.StructField("canonical", T.StringType(), False),
])

SCHEMAS = {
    "games": GAMES,
    "plays": PLAYS,
    "teams": TEAMS,
    "team_aliases": TEAM_ALIASES,
}

# Column order of the play feed, used wherever a job must return "all plays columns".
PLAY_COLUMNS = [f.name for f in PLAYS.fields]
GAME_COLUMNS = [f.name for f in GAMES.fields]
