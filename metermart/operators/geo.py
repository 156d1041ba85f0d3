"""Spatial analyses on a 0.01-degree grid: heat maps, top cells, flows, PageRank, k-means.

Valid trips lie inside the city bounding box, so the grid they touch is bounded by the
rules (about 60 x 50 cells with the default box), whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metermart.functions.grid import cell
from metermart.functions.numeric import pct


def with_cells(enriched: DataFrame) -> DataFrame:
    px, py = cell(F.col("pickup_lon"), F.col("pickup_lat"))
    dx, dy = cell(F.col("dropoff_lon"), F.col("dropoff_lat"))
    return enriched.select("*", px.alias("cell_x"), py.alias("cell_y"),
                           dx.alias("to_x"), dy.alias("to_y"))


def _mean(c: str) -> Column:
    return F.sum(c).cast("double") / F.count(c)


def pickup_grid_counts(enriched: DataFrame) -> DataFrame:
    """Trips, revenue and mean total per pickup cell and pickup hour."""
    return (with_cells(enriched).filter(F.col("cell_x").isNotNull())
            .groupBy("cell_x", "cell_y", F.hour("pickup_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
                 _mean("total_amount").alias("avg_total")))


def pickup_cell_counts(enriched: DataFrame) -> DataFrame:
    return (with_cells(enriched).filter(F.col("cell_x").isNotNull())
            .groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("trips")))


def top_pickup_cells(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest pickup cells (ties to smaller x, then y) with their share of trips.

    The windows run over the per-cell counts, one row per grid cell, which the bounding
    box of valid trips keeps to a few thousand rows.
    """
    counts = pickup_cell_counts(enriched)
    order = Window.orderBy(F.desc("trips"), "cell_x", "cell_y")
    ranked = counts.select(
        F.row_number().over(order).cast("int").alias("rank"), "cell_x", "cell_y", "trips",
        pct(F.col("trips"), F.sum("trips").over(Window.partitionBy())).alias("share_pct"))
    return ranked.filter(F.col("rank") <= k)


def od_cell_flows(enriched: DataFrame) -> DataFrame:
    """Trips, mean minutes and mean total per (pickup cell, drop-off cell)."""
    return (with_cells(enriched)
            .filter(F.col("cell_x").isNotNull() & F.col("to_x").isNotNull())
            .groupBy(F.col("cell_x").alias("from_x"), F.col("cell_y").alias("from_y"), "to_x", "to_y")
            .agg(F.count(F.lit(1)).alias("trips"), _mean("duracao_minutos").alias("avg_minutes"),
                 _mean("total_amount").alias("avg_total")))


def _cell_id(x: Column, y: Column) -> Column:
    """A long id for a grid cell (coordinates in degrees * 100 fit well within 2**20)."""
    return (x.cast("long") + 1048576) * 2097152 + (y.cast("long") + 1048576)


def od_cell_pagerank(flows: DataFrame, damping: float = 0.85, tol: float = 1e-7,
                     max_iter: int = 400, steps_per_job: int = 10,
                     broadcast_limit: int = 1_000_000) -> DataFrame:
    """PageRank of grid cells over the trip-flow graph (edges weighted by trips).

    The rank r solves r = (1 - d)/n + d * (sum over in-edges of r(u) w(u,v)/out(u) + D/n),
    D being the rank held by cells without out-edges. Both added terms are the same for
    every cell, so r is proportional to the solution x of x = 1 + d * M x, where M spreads
    each cell's value over its out-edges and drops it at cells without any; r = x / sum(x).
    Iterating x needs no global quantity per step: a step is one join of the edge table
    with the value table and one group by destination. ``steps_per_job`` steps chain
    lazily, then the value table is checkpointed to the session's checkpoint folder
    (cutting lineage) and the relative change is checked. The value table is broadcast only
    when the cell count is within ``broadcast_limit``.
    """
    edges_raw = flows.select(
        _cell_id(F.col("from_x"), F.col("from_y")).alias("src"),
        _cell_id(F.col("to_x"), F.col("to_y")).alias("dst"),
        F.col("trips").cast("double").alias("w"))
    out_w = edges_raw.groupBy("src").agg(F.sum("w").alias("ow"))
    edges = (edges_raw.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("ow")).alias("p"))
             .checkpoint(eager=True))
    nodes = (flows.select(_cell_id(F.col("from_x"), F.col("from_y")).alias("id"),
                          F.col("from_x").alias("cell_x"), F.col("from_y").alias("cell_y"))
             .unionByName(flows.select(_cell_id(F.col("to_x"), F.col("to_y")).alias("id"),
                                       F.col("to_x").alias("cell_x"), F.col("to_y").alias("cell_y")))
             .distinct().checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        return nodes.select("cell_x", "cell_y", F.lit(0.0).alias("rank"))
    small = n <= broadcast_limit
    zero = nodes.select(F.col("id").alias("dst"), F.lit(0.0).alias("v"))

    def step(x: DataFrame) -> DataFrame:
        xs = x.select(F.col("id").alias("src"), "x")
        xs = F.broadcast(xs) if small else xs
        inflow = edges.join(xs, "src").select("dst", (F.col("p") * F.col("x")).alias("v"))
        per_cell = inflow.unionByName(zero).groupBy("dst").agg(F.sum("v").alias("c"))
        return per_cell.select(F.col("dst").alias("id"), (1.0 + damping * F.col("c")).alias("x"))

    x = nodes.select("id", F.lit(1.0).alias("x"))
    done = 0
    while done < max_iter:
        new = x
        for _ in range(steps_per_job - 1):
            new = step(new)
        prev = new.checkpoint(eager=True)
        new = step(prev).checkpoint(eager=True)
        done += steps_per_job
        stats = (new.join(prev.select("id", F.col("x").alias("x_old")), "id")
                 .agg(F.sum(F.abs(F.col("x") - F.col("x_old"))).alias("delta"), F.sum("x").alias("total"))
                 .first())
        x = new
        if stats["delta"] / stats["total"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} steps; raise max_iter or tol")
    total = x.agg(F.sum("x")).first()[0]
    return nodes.join(x, "id").select("cell_x", "cell_y", (F.col("x") / total).alias("rank"))


def pickup_points(enriched: DataFrame) -> DataFrame:
    c = with_cells(enriched).filter(F.col("cell_x").isNotNull())
    return c.select(F.col("pickup_lon").cast("double").alias("lon"),
                    F.col("pickup_lat").cast("double").alias("lat"))


#: With more positions than this, k-means starts from the means of small squares.
FEW_POSITIONS = 100_000


def _squares(points: DataFrame) -> DataFrame:
    """Mean position and weight of the points in each square of 0.001 degrees; the city's area bounds their number."""
    mean = lambda c: (F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(c)
    return points.groupBy(F.floor(F.col("lon") * 1000), F.floor(F.col("lat") * 1000)).agg(
        mean("lon"), mean("lat"), F.sum("weight").alias("weight")).select("lon", "lat", "weight")


def _settled_squares(squares: DataFrame, centers, shift: float):
    """Moves centers to the mean of the squares nearest to them, which are few enough for the driver's memory."""
    import numpy as np

    lon, lat, weight = (column.to_numpy() for column in squares.toArrow().columns)
    while True:
        cluster = np.argmin([(lon - x) ** 2 + (lat - y) ** 2 for x, y in centers], axis=0)
        total, east, north = (np.bincount(cluster, weight * by, len(centers)) for by in (1, lon, lat))
        used, means = total > 0, centers.copy()
        means[used] = np.stack([east[used], north[used]], axis=1) / total[used, None]
        if np.abs(means - centers).max(initial=0) <= shift:
            return centers
        centers = means


#: Centers may move by this many degrees before it is worked out again which points can change clusters.
SLACK = 5e-4


def _assigned(points: DataFrame, centers, slack: float = 0) -> DataFrame:
    """Each point with its nearest center (``cluster``) and whether another is at most ``slack`` farther away (``unsure``)."""
    apart = F.array(*[F.sqrt((F.col("lon") - F.lit(float(x))) ** 2 + (F.col("lat") - F.lit(float(y))) ** 2) for x, y in centers])
    least = F.array_min(apart)
    unsure = F.sort_array(apart)[1] - least <= slack if len(centers) > 1 else F.lit(False)
    return points.select("lon", "lat", "weight", (F.array_position(apart, least) - 1).alias("cluster"), unsure.alias("unsure"))


def _settled(points: DataFrame, centers, shift: float):
    """Moves centers to the mean of the points nearest to them until none moves by more than ``shift``.

    Returns the centers and the size of each one's cluster. While the centers stay within
    ``SLACK`` of where they were, only points about as near to a second center can change
    clusters. All others are added up once, so that most steps read a small share of the points.
    """
    import numpy as np

    def sums(assigned: DataFrame):
        """Per cluster the sums of longitude, latitude and weight, from k rows."""
        total = np.zeros((len(centers), 3))
        for row in assigned.groupBy("cluster").agg(F.sum(F.col("lon") * F.col("weight")), F.sum(F.col("lat") * F.col("weight")),
                                                   F.sum("weight")).collect():
            total[row[0]] = row[1:]
        return total

    while True:
        start = centers
        assigned = _assigned(points, start, 2.001 * SLACK)  # each of two distances changes by SLACK at most
        fixed = sums(assigned.where("not unsure"))
        between = assigned.where("unsure").select("lon", "lat", "weight").persist()
        while np.hypot(*(centers - start).T).max(initial=0) <= SLACK:
            total = fixed + sums(_assigned(between, centers))
            used, means = total[:, 2] > 0, centers.copy()
            means[used] = total[used, :2] / total[used, 2:]
            if np.abs(means - centers).max(initial=0) <= shift:
                between.unpersist()
                return centers, total[:, 2].astype(int)
            centers = means
        between.unpersist()


def pickup_kmeans(enriched: DataFrame, k: int = 8, seeds: tuple[int, ...] = (11, 23),
                  shift: float = 1e-5, model_path: str | None = None) -> DataFrame:
    """k-means service areas of valid pickups (k-means|| initialisation, best of a few seeds).

    Trips at one position count as a single weighted point. Many positions are summed up by small
    squares for the fit, so that its many passes don't grow with the trips. Then centers are moved
    to the mean of their own points, now each position by itself, until none moves by more than ``shift`` degrees, so
    every reported center lies that close to the mean of the points nearest to it, and sizes
    count exactly those points.
    """
    import numpy as np
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = pickup_points(enriched).groupBy("lon", "lat").agg(F.count(F.lit(1)).cast("double").alias("weight")).persist()
    summed = pts
    if pts.count() > FEW_POSITIONS:
        squares = _squares(pts).persist()
        # Positions packed into a few squares are told apart by themselves only.
        summed = squares if squares.count() >= 100 * k else pts
    fitted = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(summed).persist()
    models = [KMeans(k=k, seed=seed, maxIter=40, tol=1e-5, weightCol="weight").fit(fitted) for seed in seeds]
    model = min(models, key=lambda m: m.summary.trainingCost)
    if model_path:
        from metermart.sources.store import new_attempt

        model.write().save(f"{new_attempt(model_path, 'versions')}/model")
    centers = np.array(model.clusterCenters())
    if summed is not pts:
        centers = _settled_squares(summed, centers, shift)
    centers, sizes = _settled(pts, centers, shift)
    pts.unpersist()
    rows = [(i, *map(float, centers[i]), int(size)) for i, size in enumerate(sizes) if size]
    return enriched.sparkSession.createDataFrame(rows, "cluster int, center_lon double, center_lat double, size long")
