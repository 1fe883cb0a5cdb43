"""Where cars are needed: cars a zone must hold, rides that could be shared, places of greatest demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.cleaning import filter_valid, zone_trip_rules
from strata.plans.trips import DROPOFF, PICKUP, valid_gps_trips
from strata.sources.readers import read_feed
from strata.sources.schemas import TRIP_COLUMNS
from strata.sources.storage import checkpointed

# Jobs of this module that take (spark, base_dir).
JOBS = (
    "zone_cars_needed",
    "shareable_trips",
    "pickup_hot_spots",
)

# Pickups this close can share a car.
SHARE_MICROS = 5 * 60 * 1_000_000

# The grid of demand: its corner and the width of a cell, in millionths of a degree, and how
# many cells to each side count as around a cell.
CORNER_X, CORNER_Y, CELL, AROUND = -74_050_000, 40_580_000, 2_000, 2


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_valid(read_feed(spark, base_dir, "trip_records"), zone_trip_rules())


def cars_needed(trips: DataFrame) -> DataFrame:
    """``zone_id, trip_date, pickups, dropoffs, cars_needed, cars_left`` of each zone and day with traffic.

    A pickup takes a car from its zone and a dropoff leaves one, first of all at its instant.
    ``cars_needed`` must stand there when the day begins so that no pickup lacks one.

    The balance is run up within each minute and then over the minutes of the day, so the
    busiest zone's day is never one task's work.
    """
    def event(zone: str, at: str, taken: int) -> Column:
        return F.struct(F.col(zone).alias("zone_id"), F.col(at).alias("at"), F.lit(taken).alias("taken"))

    events = trips.select(F.inline(F.array(event("PULocationID", PICKUP, 1), event("DOLocationID", DROPOFF, -1))))
    instants = events.groupBy("zone_id", "at").agg(
        F.count_if(F.col("taken") > 0).alias("pickups"), F.count_if(F.col("taken") < 0).alias("dropoffs"))
    net = F.col("pickups") - F.col("dropoffs")
    day, minute = F.to_date("at").alias("trip_date"), (F.hour("at") * 60 + F.minute("at")).alias("minute")
    keys = ["zone_id", "trip_date"]
    up_to = Window.partitionBy(*keys, "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = (instants.select("zone_id", day, minute, "at", "pickups", "dropoffs")
               .withColumn("missing", F.sum(net).over(up_to))
               .groupBy(*keys, "minute")
               .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.max("missing").alias("missing")))
    before = Window.partitionBy(*keys).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return (minutes.withColumn("missing", F.col("missing") + F.coalesce(F.sum(net).over(before), F.lit(0)))
            .groupBy(*keys)
            .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
                 F.greatest(F.max("missing"), F.lit(0)).cast("long").alias("cars_needed"))
            .withColumn("cars_left", F.col("cars_needed") + F.col("dropoffs") - F.col("pickups")))


def zone_cars_needed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many cars each zone needs at the start of every day, to plan overnight moves."""
    return cars_needed(_valid(spark, base_dir))


def shared_rides(trips: DataFrame, most_micros: int = SHARE_MICROS) -> DataFrame:
    """``PULocationID, DOLocationID, trips, shared_rides``: how many pairs of trips could have shared a car.

    Trips of one route pair up when their pickups lie at most ``most_micros`` apart.  In a run
    of pickups without a wider gap, pairing neighbours leaves one over at most, which is the best.

    Runs are found within each hour first.  An hour has few of them, so joining the runs of a
    route takes little, however busy the route.  Repeats of a trip count once.
    """
    route = ["PULocationID", "DOLocationID"]
    micros = F.expr(f"timestampdiff(microsecond, timestamp_ntz'1970-01-01', {PICKUP})")
    instants = (trips.dropDuplicates(TRIP_COLUMNS)
                .groupBy(*route, F.date_trunc("hour", PICKUP).alias("hour"), micros.alias("at")).agg(F.count("*").alias("n")))

    def runs(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        """Joins neighbouring rows whose gap is small enough."""
        order = Window.partitionBy(*keys).orderBy(first)
        new = F.coalesce(F.col(first) - F.lag(last).over(order) > most_micros, F.lit(True))
        return (rows.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order))
                .groupBy(*keys, "run").agg(F.sum("n").alias("n"), F.min(first).alias("first"), F.max(last).alias("last")))

    hourly = runs(instants, [*route, "hour"], "at", "at").drop("run", "hour")
    return runs(hourly, route, "first", "last").groupBy(*route).agg(
        F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).cast("long").alias("shared_rides"))


def shareable_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many trips between each two zones could have shared a car, to judge whether pooled rides would pay."""
    return shared_rides(_valid(spark, base_dir))


def hot_spots(points: DataFrame, x: str, y: str) -> DataFrame:
    """``peak_x, peak_y, pickups, longitude, latitude`` of the places of greatest demand.

    Pickups are counted in cells of a grid.  A cell's heat is the number in the cells around
    it.  From each cell the way leads to the hottest neighbour until none is hotter (ties go
    west, then south); cells with one end are one hot spot.

    After the first count, rows are cells, whose number the area bounds.  The ways are
    followed by doubling: each round joins a cell with where its end leads.
    """
    def whole(c: str) -> Column:
        return F.round(F.col(c) * 1_000_000).cast("long")

    cells = points.groupBy(F.floor((whole(x) - CORNER_X) / CELL).cast("int").alias("x"),
                           F.floor((whole(y) - CORNER_Y) / CELL).cast("int").alias("y")).agg(
        F.count("*").alias("n"), F.sum(whole(x)).alias("sum_x"), F.sum(whole(y)).alias("sum_y"))
    cells = checkpointed(cells)

    def near(df: DataFrame, reach: int) -> DataFrame:
        """Each row once for every cell within ``reach`` of its own."""
        steps = F.sequence(F.lit(-reach), F.lit(reach))
        return (df.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
                .withColumns({"to_x": F.col("x") + F.col("dx"), "to_y": F.col("y") + F.col("dy")}))

    heat = near(cells, AROUND).groupBy(F.col("to_x").alias("x"), F.col("to_y").alias("y")).agg(F.sum("n").alias("heat"))
    # The hottest of a cell and its neighbours: the least of (-heat, x, y)
    best = near(heat, 1).groupBy("to_x", "to_y").agg(F.min(F.struct((-F.col("heat")).alias("cold"), "x", "y")).alias("to"))
    ways = checkpointed(best.select(F.struct(F.col("to_x").alias("x"), F.col("to_y").alias("y")).alias("cell"),
                             F.struct("to.x", "to.y").alias("end")))
    while True:
        onward = ways.select(F.col("cell").alias("end"), F.col("end").alias("onward"))
        longer = checkpointed(ways.join(onward, "end").select("cell", "end", "onward"))
        if longer.where(F.col("end") != F.col("onward")).isEmpty():
            break
        ways = longer.select("cell", F.col("onward").alias("end"))
    ended = ways.select(F.col("cell.x").alias("x"), F.col("cell.y").alias("y"), "end")
    return (cells.join(ended, ["x", "y"]).groupBy(F.col("end.x").alias("peak_x"), F.col("end.y").alias("peak_y"))
            .agg(F.sum("n").alias("pickups"), F.sum("sum_x").alias("sum_x"), F.sum("sum_y").alias("sum_y"))
            .select("peak_x", "peak_y", "pickups", (F.col("sum_x") / F.col("pickups") / 1e6).alias("longitude"),
                    (F.col("sum_y") / F.col("pickups") / 1e6).alias("latitude")))


def pickup_hot_spots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where GPS-coded trips begin, grouped around the places of greatest demand, to decide where cars should wait."""
    trips = valid_gps_trips(read_feed(spark, base_dir, "gps_trip_records"))
    return hot_spots(trips, "pickup_longitude", "pickup_latitude")
