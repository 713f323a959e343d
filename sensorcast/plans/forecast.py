"""Jobs over labelled training days (``labelled_days.parquet``): label statistics,
splits, error metrics and the two forecasters."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.operators import features, metrics, network, quantiles, sampling
from sensorcast.operators import forest as forest_ops
from sensorcast.plans.profiles import label_profile_files
from sensorcast.session import checkpoint_root, work_dir
from sensorcast.sources import files
from sensorcast.sources.store import position_by
from sensorcast.sources.tables import read_if_written, read_labelled_days, spread

log = logging.getLogger(__name__)


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_labelled_days(spark, data_dir))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact min, quartiles, mean and max of the label (placeholders included)."""
    return metrics.six_number_summary(_days(spark, data_dir).select("average"), "average")


def approx_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summary with sketched quartiles, for very large training sets."""
    return quantiles.approx_six_number_summary(_days(spark, data_dir).select("average"), "average")


def scale_label_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label divided by the table's largest label, with the scale kept."""
    scaled, _ = features.scale_by_max(_days(spark, data_dir).select("sensor", "date", "average"))
    return scaled


def encode_date_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator position of each row's date, the earliest date being the baseline."""
    return features.encode_date_factor(_days(spark, data_dir).select("sensor", "date")).select(
        "sensor", "date", "level_index"
    )


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows not in a training set made of the days on even days of the month."""
    days = _days(spark, data_dir).select("sensor", "date", "average")
    train = days.where(F.dayofmonth("date") % 2 == 0)
    return sampling.holdout(days, train)


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Keyed 70/30 draw per row: the same seed always gives the same sides."""
    return sampling.random_split(_days(spark, data_dir).select("sensor", "date"), 0.7, seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """70/30 split with exactly ceil(0.7 m) training rows in each quartile bin."""
    days = _days(spark, data_dir).select("sensor", "date", "average")
    return sampling.stratified_split(days, "average", 0.7, seed).select("sensor", "date", "bin", "is_train")


def approx_stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Stratified split with sketched cuts and per-bin keyed thresholds."""
    days = _days(spark, data_dir).select("sensor", "date", "average")
    return sampling.approx_stratified_split(days, "average", 0.7, seed).select("sensor", "date", "bin", "is_train")


def accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of using the day's last slot as the forecast of its label."""
    days = _days(spark, data_dir).select("average", "v144")
    return metrics.accuracy(days, pred="v144", obs="average", na_rm=True)


def _own_mean() -> Column:
    """The mean of a day's readings, null when it has none."""
    vals = F.filter(F.array(*[F.col(c) for c in features.SLOT_COLUMNS]), lambda x: x.isNotNull())
    return F.try_divide(F.aggregate(vals, F.lit(0.0), lambda a, x: a + x), F.size(vals))


def persistence_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of predicting each label with that day's own mean reading."""
    days = _days(spark, data_dir)
    pairs = days.select(F.col("average").alias("obs"), _own_mean().alias("pred")).where(F.col("obs") != 0.0)
    return metrics.accuracy(pairs, pred="pred", obs="obs", na_rm=False, with_count=True)


def fit_forest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """In-sample predictions of a default forest fitted on every labelled day."""
    frame = forest_ops.training_frame(_days(spark, data_dir))
    model = forest_ops.fit_forest(forest_ops.canonical_order(frame), seed)
    return model.transform(frame).select("sensor", "date", "label", "prediction")


def forest_forecast(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Test-side predictions of a forest fitted on a keyed 70% of the labelled days.

    Logs the test RMSE and the first 20 predictions.
    """
    result = forest_ops.forecast(_days(spark, data_dir), seed=seed)
    _log_forest(result)
    return result.predictions


def _log_forest(result: forest_ops.ForestForecast) -> None:
    log.info("test RMSE %s", result.test_rmse)
    if log.isEnabledFor(logging.INFO):
        for r in result.preview(20).collect():
            log.info("%s", r)


def forecast_by_meter_error(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The forest's error metrics on each meter's held-out days, to find meters it serves badly.

    A meter's newest day, whose label is the placeholder 0.0, is not scored.
    """
    scored = forest_ops.forecast(_days(spark, data_dir), seed=seed).predictions.where("label <> 0")
    return metrics.accuracy(scored, pred="prediction", obs="label", with_count=True, keys=("sensor",))


def _with_newest(days: DataFrame) -> DataFrame:
    """The training frame with each sensor's ``newest`` date, whose label is a placeholder."""
    return forest_ops.training_frame(days).join(days.groupBy("sensor").agg(F.max("date").alias("newest")), "sensor")


def _fit_on_known(frame: DataFrame, seed: int):
    known = frame.where(F.col("date") < F.col("newest")).drop("newest")
    if known.isEmpty():
        raise ValueError("no day has a known next day to learn from: every meter has a single day")
    return forest_ops.fit_forest(forest_ops.canonical_order(known), seed)


def fit_day_forecaster(spark: SparkSession, data_dir: str, path: str, seed: int = 42) -> None:
    """Fit a forest on all labelled days whose next day is known and save it at ``path``, unless one is there."""
    try:
        RandomForestRegressionModel.load(path)
    except (Py4JJavaError, AnalysisException):
        _fit_on_known(_with_newest(_days(spark, data_dir)), seed).save(path)


def forecast_coming_day(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each meter's mean on the day after its newest one, by a forest fitted on all days whose next day is known."""
    frame = _with_newest(_days(spark, data_dir))
    model = _fit_on_known(frame, seed)
    return model.transform(frame.where(F.col("date") == F.col("newest"))).select("sensor", "date", "prediction")


def backtest_by_week(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each week's days forecast by a forest trained on the labels that were known before its Monday.

    A label is known on the meter's next later day; newest days, whose labels are
    placeholders, take no part.  Logs the error metrics of each week.
    """
    checkpoint_root(spark)
    days = _days(spark, data_dir)
    dates = days.select("sensor", "date").distinct()
    known = dates.withColumn("known_on", F.lead("date").over(Window.partitionBy("sensor").orderBy("date"))).where("known_on is not null")
    frame = forest_ops.training_frame(days).join(known, ["sensor", "date"]).withColumn("week", F.date_trunc("week", "date").cast("date")).checkpoint()
    path, first_known = work_dir(spark, "backtest"), frame.agg(F.min("known_on")).first()[0]
    # One forest for each week of the table's span.
    for (week,) in frame.select("week").where(F.col("week") > F.lit(first_known)).distinct().orderBy("week").collect():
        train = frame.where(F.col("known_on") < F.lit(week))
        model = forest_ops.fit_forest(forest_ops.canonical_order(train.select("sensor", "date", "label", "features")), seed)
        scored = model.transform(frame.where(F.col("week") == F.lit(week)))
        scored.select("week", "sensor", "date", "label", "prediction", F.lit(train.count()).cast("long").alias("n_train")).write.mode("append").parquet(path)
    tested = read_if_written(spark, path, "week date, sensor string, date date, label double, prediction double, n_train long")
    if log.isEnabledFor(logging.INFO):
        for row in metrics.accuracy(tested, pred="prediction", obs="label", with_count=True, keys=("week",)).orderBy("week").collect():
            log.info("%s", row)
    return tested


def forecast_from_profile_files(spark: SparkSession, profiles: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """From a folder of wide profile files to the forest's predictions on held-out days.

    The days are labelled and written as one training CSV per sensor below
    ``out`` (default: a new folder under the checkpoint root); the forest is
    trained and tested on those files.  Logs the test RMSE.
    """
    out = out or work_dir(spark, "profile-forecast")
    label_profile_files(spark, profiles, out)
    days = files.read_training_csv(spark, f"{out}/training", files.training_schema(spark, f"{out}/training"))
    width = sum(c.startswith("V") for c in days.columns)
    frame = days.select(
        # An empty sensor id has no folder name of its own and reads back as null.
        F.coalesce("sensor", F.lit("")).alias("sensor"), F.col("Date").alias("date"), F.col("Average").alias("label"),
        features.slot_vector(width).alias("features"))
    result = forest_ops.forecast_frame(frame, seed=seed)
    _log_forest(result)
    return result.predictions


def observed_vs_predicted(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out days with observed label, forest prediction, absolute error and rank; logs the test RMSE."""
    result = forest_ops.forecast(_days(spark, data_dir), seed=seed)
    _log_forest(result)
    pairs = result.predictions.select("sensor", "date", F.col("label").alias("observed"), "prediction",
                         F.abs(F.col("label") - F.col("prediction")).alias("abs_error"))
    ranked = position_by(pairs.withColumn("_neg", -F.col("abs_error")), ["_neg", "sensor", "date"])
    return ranked.select("sensor", "date", "observed", "prediction", "abs_error",
                         (F.col("position") + 1).cast("int").alias("rank"))


def preview_predictions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The first 20 test predictions by date and sensor."""
    return forest_ops.forecast(_days(spark, data_dir), seed=seed).preview(20)


# -- neural network -------------------------------------------------------------

def _network_frame(days: DataFrame, scale: float) -> DataFrame:
    return days.select(
        "sensor", "date", "average", features.slot_array().alias("x"),
        F.try_divide(F.col("average"), F.lit(scale)).alias("y"), F.coalesce(_own_mean(), F.lit(0.0)).alias("own_mean"),
    )


def fit_network(spark: SparkSession, data_dir: str, size: int = 3, decay: float = 1e-4, seed: int = 42,
                max_iter: int = 100) -> DataFrame:
    """A size-3 network fitted to the max-scaled label of every day, with its in-sample output.

    The final loss and iteration count are on the returned frame's
    ``network`` attribute.
    """
    days = _days(spark, data_dir)
    scale = features.label_scale(days)
    frame = _network_frame(days, scale)
    model = network.fit_networks(frame.select("x", "y"), [network.NetworkSpec(size, decay)], seed, max_iter)[0]
    out = network.predict(model, frame).select("sensor", "date", F.col("y").alias("scaled"), "fitted")
    out.network = model
    return out


def tune_network(spark: SparkSession, data_dir: str, seed: int = 42, resamples: int = 25) -> DataFrame:
    """Mean and spread of out-of-bag RMSE for each network size and decay, and the choice."""
    days = _days(spark, data_dir)
    frame = _network_frame(days, features.label_scale(days))
    return network.tune(frame, resamples=resamples, seed=seed).table


@dataclass
class NetworkForecast:
    predictions: DataFrame  # sensor, date, obs, pred (original units)
    split: DataFrame  # every day with its features, its own mean and ``is_train``
    model: network.FittedNetwork
    label_summary: DataFrame
    accuracy: DataFrame
    chosen: network.NetworkSpec
    tuning: DataFrame
    scale: float


def forecast_with_network(days: DataFrame, seed: int = 42, resamples: int = 25, with_date: bool = False) -> NetworkForecast:
    """Scale, stratified split, tune, refit and score the network on the held-out days.

    With ``with_date`` the date is a feature too: one input for each distinct
    date but the earliest, so that what all meters share on a day is learnt.
    Dates are numbered before the split, so held-out days have theirs as well.
    """
    scale = features.label_scale(days)
    frame, levels = _network_frame(days, scale), 0
    if with_date:
        frame, levels = features.with_levels(frame, "date")
    checkpoint_root(days.sparkSession)
    split = sampling.stratified_split(frame, "average", 0.7, seed).checkpoint()
    train = split.where("is_train")
    tuning = network.tune(train, resamples=resamples, seed=seed, levels=levels)
    inputs = ["x", "y", *(["level"] if levels else [])]
    model = network.fit_networks(train.select(*inputs), [tuning.best], seed, levels=levels)[0]
    preds = network.predict(model, split.where(~F.col("is_train"))).select(
        "sensor", "date", F.col("average").alias("obs"), features.unscale(F.col("fitted"), scale).alias("pred")
    )
    return NetworkForecast(
        predictions=preds,
        split=split,
        model=model,
        label_summary=metrics.six_number_summary(days.select("average"), "average"),
        accuracy=metrics.accuracy(preds, pred="pred", obs="obs"),
        chosen=tuning.best,
        tuning=tuning.table,
        scale=scale,
    )


def network_forecast(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out days with observed label and the tuned network's unscaled prediction.

    Logs the label summary, the chosen size and decay and the test metrics.
    """
    return _logged(forecast_with_network(_days(spark, data_dir), seed))


def network_forecast_with_date(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """As :func:`network_forecast`, with the date as a feature beside the 144 readings."""
    return _logged(forecast_with_network(_days(spark, data_dir), seed, with_date=True))


def _logged(report: NetworkForecast) -> DataFrame:
    if log.isEnabledFor(logging.INFO):
        log.info("label %s", report.label_summary.first())
        log.info("chosen size %s, decay %s", report.chosen.size, report.chosen.decay)
        log.info("test %s", report.accuracy.first())
    return report.predictions


def compare_forecasters(spark: SparkSession, data_dir: str, seed: int = 42, resamples: int = 25) -> DataFrame:
    """Error metrics of the forest, the tuned network and persistence on the same held-out days.

    Persistence forecasts a day's own mean.  Newest days, whose label is the
    placeholder 0.0, train but are not scored.
    """
    report = forecast_with_network(_days(spark, data_dir), seed, resamples)
    frame = report.split.withColumnsRenamed({"average": "label"}).withColumn("features", array_to_vector("x"))
    train = frame.where("is_train").select("sensor", "date", "label", "features")
    forest = forest_ops.fit_forest(forest_ops.canonical_order(train), seed)
    test = network.predict(report.model, report.split.where("not is_train and average <> 0"))
    scored = forest.transform(test.withColumn("features", array_to_vector("x")))
    guess = lambda model, value: F.struct(F.lit(model).alias("model"), value.alias("pred"))
    guesses = scored.select("average", F.inline(F.array(
        guess("forest", F.col("prediction")), guess("network", features.unscale(F.col("fitted"), report.scale)),
        guess("persistence", F.col("own_mean")))))
    return metrics.accuracy(guesses, pred="pred", obs="average", with_count=True, keys=("model",))


def forecast_from_readings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """End to end from raw reading lines: deduplicated day profiles, next-day-mean
    labels, a forest fitted on a keyed 70% of the days and its test predictions.

    Output: ``sensor, date, n_slots, label, prediction, test_rmse`` for the
    held-out days; the label is the next available day's mean (0.0 on each
    sensor's newest day, as in the training tables).
    """
    from sensorcast.operators import profiles
    from sensorcast.plans.readings import daily_profiles

    prof = daily_profiles(spark, data_dir).withColumn("day_mean", profiles.day_mean(F.col("values")))
    labelled = profiles.with_next_day_mean(prof)
    days = labelled.selectExpr(
        "sensor", "date", "n_slots", "next_day_mean AS average",
        *[f"values[{i}] AS v{i + 1}" for i in range(144)],
    )
    frame = days.select("sensor", "date", "n_slots", F.col("average").alias("label"), features.slot_vector().alias("features"))
    result = forest_ops.forecast_frame(frame, seed=seed)
    return result.predictions.select(
        "sensor", "date", "n_slots", "label", "prediction", F.lit(result.test_rmse).alias("test_rmse")
    )
