"""How the learned models deal out their trips and keep their scores, on made-up rows."""

import datetime as dt

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from metermart.operators import models

FEATURES = ["f_distance", "f_hour"]


def test_similar_trips_train_together_and_are_scored_once(spark):
    first = dt.datetime(2016, 2, 1)
    # Made-up trips: all within one input partition, in no order of their features.
    rows = [(first + dt.timedelta(minutes=i), i % 2, float(i * 37 % 101), 1.0, float(i * 37 % 101), i % 4 == 0,
             float(i * 37 % 101), float(i % 24)) for i in range(800)]
    trips = spark.createDataFrame(rows, [*models.DEDUP_KEYS, "label", "is_test", *FEATURES]).coalesce(1)
    train, test = models._split(trips, FEATURES)
    assert (train.count(), test.count()) == (600, 200)

    parts = train.select(*FEATURES).rdd.glom().collect()
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism
    assert all(part == sorted(part) for part in parts)
    assert max(map(len, parts)) < 2 * 600 / len(parts)

    model = RandomForestRegressor(numTrees=2, maxDepth=3, seed=7, **models.GROWTH).fit(train)
    scored = models._score(model, test, "predicted", F.col("prediction"))
    assert scored.count() == 200 and scored.filter("predicted is null").count() == 0
    assert "UDF" not in scored._jdf.queryExecution().executedPlan().toString()
