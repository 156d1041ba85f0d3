"""Learned models on valid trips with Spark ML: fare, tip and duration models, and an
hourly demand forecast. Training and scoring are distributed: random forests over
assembled feature vectors, whose trees grow level by level from per-partition histogram
aggregates; held-out scoring uses pickups from a cut-off date on. Each model is stored,
and its test metrics are written next to it as one JSON row.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.functions.timefn import weekday_sunday0
from metermart.operators.geo import with_cells
from metermart.schema import DEDUP_KEYS

TEST_FROM = dt.date(2016, 3, 1)

#: About how many trips one task holds in memory while trees grow.
TRIPS_PER_TASK = 1_000_000

#: Every trip's place in each tree is kept between levels instead of being searched from the
#: root again. Trees are shallow, so places are recomputed, not read from files, if lost.
GROWTH = {"cacheNodeIds": True, "checkpointInterval": -1}


def _num(c: Column) -> Column:
    """A numeric feature with null mapped to -1 (trees split it off as its own value)."""
    return F.coalesce(c.cast("double"), F.lit(-1.0))


def trip_features(enriched: DataFrame, test_from: dt.date = TEST_FROM) -> DataFrame:
    """Candidate features of a trip; each model picks the ones it may use."""
    c = with_cells(enriched)
    return c.select(
        *DEDUP_KEYS, "tip_amount", "payment_type", "duracao_minutos", "faixa_distancia",
        _num(F.col("trip_distance")).alias("f_distance"),
        _num(F.col("duracao_minutos")).alias("f_minutes"),
        _num(F.hour("pickup_time")).alias("f_hour"),
        _num(weekday_sunday0("pickup_time")).alias("f_weekday"),
        _num(F.col("vendor_id")).alias("f_vendor"),
        _num(F.col("payment_type")).alias("f_payment"),
        _num(F.col("rate_code_id")).alias("f_rate"),
        _num(F.col("passenger_count")).alias("f_passengers"),
        _num(F.col("cell_x")).alias("f_px"), _num(F.col("cell_y")).alias("f_py"),
        _num(F.col("to_x")).alias("f_dx"), _num(F.col("to_y")).alias("f_dy"),
        (F.col("pickup_time").cast("date") >= F.lit(test_from)).alias("is_test"),
    )


def _assemble(df: DataFrame, features: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def _split(data: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame]:
    """Materialize the feature table once (checkpoint folder), then split train and test.

    Training makes several passes and scoring one more; reading a checkpoint avoids
    recomputing deduplication and enrichment for each, and survives lost executors.

    Every task gets the same share of the trips, sorted by their features. Similar trips
    reach the same tree nodes, so a pass keeps updating counters that are still in the
    processor's cache, where trips in time order would touch all nodes in turn.
    """
    cores = data.sparkSession.sparkContext.defaultParallelism
    tasks = cores * max(2, math.ceil(data.count() / (cores * TRIPS_PER_TASK)))
    data = (data.select(*DEDUP_KEYS, "label", "is_test", *features)
            .repartition(tasks, *DEDUP_KEYS).sortWithinPartitions(*features).checkpoint(eager=True))
    data = _assemble(data, features)
    return data.filter(~F.col("is_test")), data.filter(F.col("is_test"))


def _score(model, test: DataFrame, name: str, prediction: Column) -> DataFrame:
    """Held-out trips with their label and prediction, kept so that metrics and result share one scoring."""
    return model.transform(test).select(*DEDUP_KEYS, "label", prediction.alias(name)).checkpoint(eager=True)


def _store(model, metrics: DataFrame, model_path: str | None) -> None:
    """Save the model and its test metrics as a new version under ``model_path``."""
    if model_path:
        from metermart.sources.store import new_attempt

        target = new_attempt(model_path, "versions")
        model.write().save(f"{target}/model")
        metrics.coalesce(1).write.json(f"{target}/metrics")


def r_squared(scored: DataFrame, label: str, pred: str) -> DataFrame:
    """Test R-squared in one aggregate: 1 - SSE / (sum y^2 - (sum y)^2 / n)."""
    y, p = F.col(label), F.col(pred)
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"),
                     F.sum((y - p) * (y - p)).alias("sse"))
    return agg.select("n", (1 - F.col("sse") / (F.col("syy") - F.col("sy") * F.col("sy") / F.col("n"))).alias("r2"))


FARE_FEATURES = ["f_distance", "f_minutes", "f_hour", "f_weekday", "f_vendor", "f_payment", "f_rate",
                 "f_passengers"]


def fare_regression(enriched: DataFrame, model_path: str | None = None, num_trees: int = 40,
                    max_depth: int = 10) -> DataFrame:
    """Predict each held-out trip's total from distance, duration, time and codes."""
    from pyspark.ml.regression import RandomForestRegressor

    data = (trip_features(enriched).filter(F.col("total_amount").isNotNull())
            .withColumn("label", F.col("total_amount").cast("double")))
    train, test = _split(data, FARE_FEATURES)
    model = RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=7, **GROWTH).fit(train)
    scored = _score(model, test, "predicted_total", F.col("prediction"))
    _store(model, r_squared(scored, "label", "predicted_total"), model_path)
    return scored.select(*DEDUP_KEYS, "predicted_total")


TIP_FEATURES = ["f_distance", "f_minutes", "f_hour", "f_weekday", "f_vendor", "f_passengers", "f_rate",
                "f_px", "f_py"]


def tip_classifier(enriched: DataFrame, model_path: str | None = None, num_trees: int = 60,
                   max_depth: int = 6) -> DataFrame:
    """Probability that a held-out card trip is tipped; stores AUC and log loss."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    card = (trip_features(enriched).filter((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
            .withColumn("label", (F.col("tip_amount") > 0).cast("double")))
    train, test = _split(card, TIP_FEATURES)
    fitted = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=7, **GROWTH).fit(train)
    # Score with a copy: the fitted model keeps a training summary that refers to the
    # session, which stops serializing once the session has used DataFrame.observe.
    model = fitted.copy()
    p = F.least(F.greatest(F.col("p_tip"), F.lit(1e-15)), F.lit(1 - 1e-15))
    scored = _score(model, test, "p_tip", vector_to_array("probability")[1])
    if model_path:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_tip").evaluate(scored)
        base_rate = train.agg(F.avg("label")).first()[0]
        q = min(max(base_rate, 1e-15), 1 - 1e-15)
        y = F.col("label")
        metrics = scored.withColumn("_p", p).agg(
            F.lit(auc).alias("auc"),
            (-F.avg(y * F.log("_p") + (1 - y) * F.log(1 - F.col("_p")))).alias("log_loss"),
            (-F.avg(y * F.log(F.lit(q)) + (1 - y) * F.log(F.lit(1 - q)))).alias("constant_log_loss"))
        _store(model, metrics, model_path)
    return scored.select(*DEDUP_KEYS, "p_tip")


DURATION_FEATURES = ["f_distance", "f_hour", "f_weekday", "f_vendor", "f_rate", "f_px", "f_py", "f_dx", "f_dy"]


def duration_regression(enriched: DataFrame, model_path: str | None = None, num_trees: int = 40,
                        max_depth: int = 10) -> DataFrame:
    """Predict held-out trips' minutes; stores the test mean absolute error.

    Durations have a long tail of multi-day trips, and the error measure is absolute, so
    the target is the conditional median. The forest fits log(1 + minutes): squared loss
    there tracks the median of the log, and a monotone transform maps medians to medians,
    while the tail no longer dominates the splits.
    """
    from pyspark.ml.regression import RandomForestRegressor

    data = (trip_features(enriched).filter(F.col("duracao_minutos").isNotNull())
            .withColumn("label", F.col("duracao_minutos").cast("double")))
    train, test = _split(data, DURATION_FEATURES)
    model = (RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=7, **GROWTH)
             .fit(train.withColumn("label", F.log1p("label"))))
    scored = _score(model, test, "predicted_minutes", F.greatest(F.expm1("prediction"), F.lit(0.0)))
    metrics = scored.agg(F.avg(F.abs(F.col("label") - F.col("predicted_minutes"))).alias("mae"))
    _store(model, metrics, model_path)
    return scored.select(*DEDUP_KEYS, "predicted_minutes")


def hourly_demand_forecast(hourly: DataFrame, history_start: dt.date = dt.date(2016, 1, 1),
                           history_end: dt.date = dt.date(2016, 3, 17),
                           horizon_start: dt.date = dt.date(2016, 3, 18),
                           horizon_end: dt.date = dt.date(2016, 3, 31),
                           recent_weeks: int = 4, recent_weight: float = 0.5) -> DataFrame:
    """Trips per pickup hour for the horizon from the history's weekly seasonality.

    ``hourly`` holds (data_corrida, hora_dia, volume). Hours of the history without trips
    count 0 (a calendar of every history hour is generated and left-joined). The forecast
    for a weekday and hour blends the mean over the whole history with the mean over the
    last ``recent_weeks`` weeks, tracking level shifts while keeping the weekly shape.
    """
    spark = hourly.sparkSession
    days = (history_end - history_start).days + 1
    grid = (spark.range(days * 24)
            .select(F.date_add(F.lit(history_start), (F.col("id") / 24).cast("int")).alias("data_corrida"),
                    (F.col("id") % 24).alias("hora_dia")))
    vol = hourly.select("data_corrida", F.col("hora_dia").cast("long").alias("hora_dia"), "volume")
    hist = (grid.join(vol, ["data_corrida", "hora_dia"], "left")
            .select("data_corrida", "hora_dia", F.coalesce(F.col("volume"), F.lit(0)).cast("double").alias("v"),
                    (F.dayofweek("data_corrida") - 1).alias("dow")))
    recent_from = history_end - dt.timedelta(days=7 * recent_weeks - 1)
    season = hist.groupBy("dow", "hora_dia").agg(
        F.avg("v").alias("all_mean"),
        F.avg(F.when(F.col("data_corrida") >= F.lit(recent_from), F.col("v"))).alias("recent_mean"))
    hdays = (horizon_end - horizon_start).days + 1
    target = (spark.range(hdays * 24)
              .select(F.date_add(F.lit(horizon_start), (F.col("id") / 24).cast("int")).alias("data_corrida"),
                      (F.col("id") % 24).alias("hora_dia"))
              .withColumn("dow", F.dayofweek("data_corrida") - 1))
    blend = ((1 - recent_weight) * F.col("all_mean")
             + recent_weight * F.coalesce(F.col("recent_mean"), F.col("all_mean")))
    return (target.join(season, ["dow", "hora_dia"], "left")
            .select("data_corrida", F.col("hora_dia").cast("long").alias("hora_dia"),
                    F.greatest(F.coalesce(blend, F.lit(0.0)), F.lit(0.0)).alias("forecast")))


def seasonal_baseline_error(hourly: DataFrame, forecast: DataFrame) -> DataFrame:
    """Mean absolute error of a forecast against the actual volumes (0 for missing hours)."""
    actual = hourly.select("data_corrida", F.col("hora_dia").cast("long").alias("hora_dia"), "volume")
    j = forecast.join(actual, ["data_corrida", "hora_dia"], "left")
    return j.agg(F.avg(F.abs(F.col("forecast") - F.coalesce(F.col("volume"), F.lit(0)))).alias("mae"))


