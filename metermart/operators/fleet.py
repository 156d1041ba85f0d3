"""Cabs at work over time: how many carry passengers at once, and when one last became free nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metermart.functions.timefn import epoch_micros
from metermart.operators.geo import with_cells
from metermart.schema import DEDUP_KEYS


def _hour_start(at: str) -> Column:
    """The clock hour of a wall-clock time, which no session zone shifts."""
    t = F.col(at)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def concurrent_trips(enriched: DataFrame) -> DataFrame:
    """Per clock hour with a trip under way: the most at one moment, the first such moment, and the mean.

    A sweep over pickups (+1) and drop-offs (-1), summed per moment and then swept hour by hour, side by
    side. Each hour is summed up as if it began with no trip under way: its highest count, when that was,
    and the time that trips took. The number under way when it begins is added afterwards; it comes from
    the sums of all hours before. So a trip over several days costs two changes, not a row an hour, and
    only the hours, which the calendar bounds, pass through one task.
    """
    hour = F.expr("interval 1 hour")
    change = F.explode(F.array(F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("dropoff_time").alias("at"), F.lit(-1).alias("change"))))
    # As many pickups as drop-offs at one moment change nothing.
    changes = (enriched.select(change.alias("c")).select("c.*").groupBy("at").agg(F.sum("change").alias("change"))
               .where("change != 0").withColumn("hour_start", _hour_start("at")))
    inside = Window.partitionBy("hour_start").orderBy("at")
    until = F.coalesce(F.lead("at").over(inside), F.col("hour_start") + hour)
    moments = changes.select("hour_start", "at", "change", F.sum("change").over(inside).alias("more"),
                             (epoch_micros(until) - epoch_micros("at")).alias("micros"))
    hours = moments.groupBy("hour_start").agg(
        F.sum("change").alias("change"), F.min("at").alias("first"), F.max("more").alias("more"),
        F.min_by("at", F.struct(-F.col("more"), "at")).alias("peak_at"), F.sum(F.col("more") * F.col("micros")).alias("micros"))
    in_order = Window.orderBy("hour_start")
    hours = hours.withColumns({"next": F.lead("hour_start").over(in_order), "after": F.sum("change").over(in_order)})
    # The hours up to the next change keep the number under way after this one.
    quiet = (F.col("after") > 0) & (F.col("next") > F.col("hour_start") + hour)
    swept = hours.select("*", (F.col("after") - F.col("change")).alias("before"), F.posexplode(
        F.when(quiet, F.sequence("hour_start", F.col("next") - hour, hour)).otherwise(F.array("hour_start"))).alias("later", "hour"))
    most_at_begin = (F.col("first") > F.col("hour_start")) & (F.col("more") <= 0)

    def of(changing: Column, quiet: Column) -> Column:
        return F.when(F.col("later") == 0, changing).otherwise(quiet)

    return swept.select(
        F.col("hour").alias("hour_start"),
        of(F.col("before") + F.when(most_at_begin, 0).otherwise(F.col("more")), F.col("after")).alias("peak_trips"),
        of(F.when(most_at_begin, F.col("hour_start")).otherwise(F.col("peak_at")), F.col("hour")).alias("peak_at"),
        (of(F.col("before") * 3_600_000_000 + F.col("micros"), F.col("after") * 3_600_000_000).cast("double")
         / 3_600_000_000).alias("avg_trips")).where("peak_trips > 0")


def last_dropoff_before_pickup(enriched: DataFrame) -> DataFrame:
    """For every trip the latest drop-off in its pickup cell up to its pickup, and the seconds since then.

    An as-of join by one sorted pass over the drop-offs and pickups of each cell and hour. What earlier
    hours have to say is one time per cell and hour, so a busy cell is spread over many tasks.
    """
    cell = ["cell_x", "cell_y"]
    trips = with_cells(enriched).select(*DEDUP_KEYS, *cell, F.col("pickup_time").alias("at"), "to_x", "to_y", "dropoff_time")
    ends = trips.where("to_x is not null").select(
        F.col("to_x").alias("cell_x"), F.col("to_y").alias("cell_y"), F.col("dropoff_time").alias("at")).distinct()
    events = (trips.select(*DEDUP_KEYS, *cell, "at", F.lit(True).alias("pickup"))
              .unionByName(ends.withColumn("pickup", F.lit(False)), allowMissingColumns=True).withColumn("hour", _hour_start("at")))
    free = F.max(F.when(~F.col("pickup"), F.col("at")))
    hours = events.groupBy(*cell, "hour").agg(free.alias("free"))
    earlier = hours.select(F.struct(*cell, "hour").alias("place"), F.max("free").over(
        Window.partitionBy(*cell).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    so_far = Window.partitionBy(*cell, "hour").orderBy("at", "pickup").rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("seen", free.over(so_far)).where("pickup")
    last = F.coalesce("seen", "earlier")
    return (seen.join(earlier, (seen.cell_x == F.col("place.cell_x")) & (seen.cell_y == F.col("place.cell_y"))
                      & (seen.hour == F.col("place.hour")), "left")
            .select(*DEDUP_KEYS, *cell, last.alias("last_dropoff"),
                    F.floor((epoch_micros("pickup_time") - epoch_micros(last)) / 1_000_000).alias("gap_seconds")))
