"""Modelling jobs on the matchup table: the split, least squares, picks and backtests.

The label is the negated market line (a home favourite is negative) and the
features are the eight weekly ranks, four measures for each side. Seasons
2017-2020 train; later seasons test.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.functions.betting import negate
from linecraft.operators.backtest import accuracy, grade_picks
from linecraft.operators.folds import fold_of
from linecraft.operators.linear import LinearFit, fit_ols, fit_ols_excluding_groups, fit_statistics
from linecraft.operators.metrics import regression_metrics, summarize_metrics
from linecraft.operators.sequence import exact_quantiles
from linecraft.plans.features import FEATURE_COLUMNS, canonical_games, matchup_features_df
from linecraft.plans.outcomes import cover_outcomes_df
from linecraft.plans.features import written
from linecraft.sources.tables import Tables

TRAIN_SEASONS = (2017, 2018, 2019, 2020)
TEST_AFTER = 2020
LABEL = "label"
MIN_TRAIN_ROWS = 10
FOLD_SEED = 234
FOLDS = 10
HISTOGRAM_BINS = 30


@dataclass
class ModelData:
    """The modelling table split into training and test rows, materialised once."""

    spark: SparkSession
    tables: Tables
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("season").isin(list(TRAIN_SEASONS)) & F.col(LABEL).isNotNull())

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("season") > TEST_AFTER)


def model_rows(matchups: DataFrame) -> DataFrame:
    """``game_id``, ``season``, the negated line as ``label`` and the eight rank features."""
    return matchups.select("game_id", "season", negate("spread_line").alias(LABEL), *FEATURE_COLUMNS)


def load_model_data(spark: SparkSession, data_dir: str, first_season: int | None = TRAIN_SEASONS[0]) -> ModelData:
    """Build the matchup table, keep the model columns and write them once for reuse.

    Seasons before ``first_season`` are neither trained nor tested on, so they aren't read.
    """
    tables = Tables(spark, data_dir, (first_season, None))
    rows = written(spark, model_rows(matchup_features_df(tables)), "model_rows")
    return ModelData(spark, tables, rows)


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], T._parse_datatype_string(ddl))


SCORE_DDL = "game_id string, season int, label double, pred double, resid double"


def score(rows: DataFrame, fit: LinearFit) -> DataFrame:
    pred = fit.prediction()
    return rows.select(
        "game_id", "season", F.col(LABEL).alias("label"), pred.alias("pred"),
        (F.col(LABEL) - pred).alias("resid"),
    )


def linear_model(data: ModelData) -> LinearFit | None:
    train = data.train
    fit = fit_ols(train, LABEL, FEATURE_COLUMNS)
    if fit.n < MIN_TRAIN_ROWS:
        return None
    return fit


def graded(data: ModelData, scored: DataFrame) -> DataFrame:
    games = canonical_games(data.tables.games, data.tables.aliases)
    covers = cover_outcomes_df(data.tables)
    out = grade_picks(scored, games, covers)
    return out.select(
        "game_id", "season", "label", "pred", "resid", "pick", "actual_cover_team",
        "result", "away_team", "home_team", "hit",
    )


GRADED_DDL = (
    "game_id string, season int, label double, pred double, resid double, pick string, "
    "actual_cover_team string, result int, away_team string, home_team string, hit int"
)


# Jobs -----------------------------------------------------------------------

def season_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matchup row labelled ``train`` or ``test`` by season, with the negated line as label."""
    data = load_model_data(spark, data_dir)
    train = data.train.select("game_id", "season", F.lit("train").alias("split"), F.col(LABEL).alias("label"))
    test = data.test.select("game_id", "season", F.lit("test").alias("split"), F.col(LABEL).alias("label"))
    return train.unionByName(test)


def linear_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares prediction and residual for every test game."""
    data = load_model_data(spark, data_dir)
    fit = linear_model(data)
    if fit is None:
        return _empty(spark, SCORE_DDL)
    return score(data.test, fit)


def linear_graded_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test game: the least-squares pick against the negated line, who covered, and whether it hit."""
    data = load_model_data(spark, data_dir)
    fit = linear_model(data)
    if fit is None:
        return _empty(spark, GRADED_DDL)
    return graded(data, score(data.test, fit))


def linear_spread_backtest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Hit rate of least-squares picks per test season; writes the accuracy table and returns it."""
    picks = linear_graded_picks(spark, data_dir)
    table = accuracy(picks, ["season"]).select("season", "graded", "hits", "accuracy")
    return written(spark, table, "linear_spread_backtest") if out_path is None else _write_to(spark, table, out_path)


def _write_to(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def accuracy_overall(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    """Share of correct least-squares picks over all graded test games."""
    picks = linear_graded_picks(spark, data_dir)
    return accuracy(picks, None, skip_nulls).select("graded", "hits", "accuracy")


def linear_accuracy_train_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate per training season of the least-squares model scored on its own training rows."""
    data = load_model_data(spark, data_dir)
    fit = linear_model(data)
    if fit is None:
        return _empty(spark, "season int, graded bigint, hits bigint, accuracy double")
    picks = graded(data, score(data.train, fit))
    return accuracy(picks, ["season"]).select("season", "graded", "hits", "accuracy")


def linear_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MAPE, RMSE and squared correlation of least-squares predictions on test games."""
    scored = linear_score_rows(spark, data_dir)
    return regression_metrics(scored, "label", "pred").select("metric", "value")


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the least-squares model with standard errors, t statistics and p values."""
    data = load_model_data(spark, data_dir)
    fit = linear_model(data)
    ddl = "term string, estimate double, std_error double, t_value double, p_value double"
    if fit is None:
        return _empty(spark, ddl)
    st = fit_statistics(data.train, fit, LABEL)
    terms = ["intercept"] + fit.features
    def value(v):
        return None if v is None or np.isnan(v) else float(v)

    rows = [
        (term, value(fit.coef[i]), value(st["std_error"][i]), value(st["t_value"][i]), value(st["p_value"][i]))
        for i, term in enumerate(terms)
    ]
    return spark.createDataFrame(rows, T._parse_datatype_string(ddl))


def linear_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual standard error, R squared, adjusted R squared and the F test of the least-squares model."""
    data = load_model_data(spark, data_dir)
    fit = linear_model(data)
    ddl = ("n bigint, df_residual bigint, sigma double, r_squared double, adj_r_squared double, "
           "f_statistic double, f_p_value double")
    if fit is None:
        return _empty(spark, ddl)
    st = fit_statistics(data.train, fit, LABEL)
    row = (st["n"], st["df_residual"], st["sigma"], st["r_squared"], st["adj_r_squared"],
           st["f_statistic"], st["f_p_value"])
    return spark.createDataFrame([row], T._parse_datatype_string(ddl))


def linear_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, median and maximum of the training residuals (interpolated quantiles)."""
    data = load_model_data(spark, data_dir)
    fit = linear_model(data)
    ddl = "min double, q1 double, median double, q3 double, max double"
    if fit is None:
        return _empty(spark, ddl)
    found = exact_quantiles(score(data.train, fit), "resid", [0.0, 0.25, 0.5, 0.75, 1.0])
    return spark.createDataFrame([found], T._parse_datatype_string(ddl))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training game's cross-validation fold, from a seeded hash of its id."""
    data = load_model_data(spark, data_dir)
    return data.train.select("game_id", fold_of("game_id", FOLD_SEED, FOLDS).alias("fold"))


def cv_linear_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four error metrics of least squares on each held-out fold of the training seasons.

    All fold fits come from one grouped aggregation; held-out predictions
    select each row's fold coefficients with a CASE expression (no join).
    """
    data = load_model_data(spark, data_dir)
    rows = data.train.withColumn("fold", fold_of("game_id", FOLD_SEED, FOLDS))
    fits = fit_ols_excluding_groups(rows, LABEL, FEATURE_COLUMNS, "fold")
    if not fits:
        return _empty(spark, "fold int, metric string, value double, n bigint")
    pred = None
    for fold, fit in fits.items():
        pred = (F.when(F.col("fold") == fold, fit.prediction()) if pred is None
                else pred.when(F.col("fold") == fold, fit.prediction()))
    scored = rows.withColumn("pred", pred)
    return regression_metrics(scored, LABEL, "pred", ["fold"]).select("fold", "metric", "value", "n")


def cv_linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, fold count and standard error of each cross-validated least-squares metric."""
    return summarize_metrics(cv_linear_fold_metrics(spark, data_dir), [])


def _label_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model_data(spark, data_dir, first_season=None).rows.select(F.col(LABEL).alias("y"))


def line_summary(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    """Row count, mean, minimum and maximum of the negated line over the matchup table."""
    y = F.col("y")
    stats = {"mean": F.avg(y), "min": F.min(y), "max": F.max(y)}
    if not skip_nulls:
        stats = {k: F.when(F.count(y) == F.count(F.lit(1)), v) for k, v in stats.items()}
    return _label_column(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"), *[v.cast("double").alias(k) for k, v in stats.items()]
    )


def line_median(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    """Exact (interpolated) median of the negated line over the matchup table."""
    y = F.col("y")
    med = F.percentile(y, 0.5)
    if not skip_nulls:
        med = F.when(F.count(y) == F.count(F.lit(1)), med)
    return _label_column(spark, data_dir).agg(med.cast("double").alias("median"))


def line_histogram(spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of the negated line in equal-width bins from its minimum to its maximum.

    The range is one small aggregate brought to the driver; binning is then a
    literal expression per row and one grouped count. A value on an inner
    edge belongs to the upper bin and the maximum to the last bin.
    """
    ys = _label_column(spark, data_dir).where(F.col("y").isNotNull())
    rng = ys.agg(F.min("y").alias("lo"), F.max("y").alias("hi"), F.count(F.lit(1)).alias("total")).first()
    ddl = "bin int, lower double, upper double, count bigint"
    if not rng["total"]:
        return _empty(spark, ddl)
    lo, hi, total = float(rng["lo"]), float(rng["hi"]), int(rng["total"])
    if hi == lo:
        return spark.createDataFrame([(1, lo, hi, total)], T._parse_datatype_string(ddl))
    width = (hi - lo) / bins

    def lower(b):
        return F.lit(lo) + (b - F.lit(1)) * F.lit(width)

    y = F.col("y")
    guess = F.least(F.floor((y - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    with_bin = ys.withColumn("g", guess).withColumn(
        "bin",
        F.when((F.col("g") > 1) & (y < lower(F.col("g"))), F.col("g") - 1)
        .when((F.col("g") < bins) & (y >= lower(F.col("g") + 1)), F.col("g") + 1)
        .otherwise(F.col("g")),
    )
    counts = with_bin.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        F.col("bin"),
        lower(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(lower(F.col("bin") + 1)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
