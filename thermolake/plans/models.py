"""Learned models over readings: device behaviour clusters and an hourly
location forecast.  Features are built with DataFrame aggregates; the
models train on Spark ML or on small aggregate tables whose size is
bounded by the fleet and the time span, not by the message volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions.time import shift, utc_hour
from thermolake.plans import summaries
from thermolake.session import run_dir, stored

CLUSTERS = 4
MIN_READINGS = 10
FEATURES = ("mean_temperature", "stddev_temperature", "slope_per_hour")


def device_features(spark: SparkSession, root: str, min_readings: int = MIN_READINGS) -> DataFrame:
    """Per device with at least ``min_readings`` distinct deliveries: level, spread and drift."""
    d = summaries.distinct_deliveries(summaries.valid(spark, root))
    hours = F.unix_micros("event_time") / F.lit(3_600_000_000.0)
    return (d.groupBy("device")
            .agg(F.count(F.lit(1)).alias("_n"), F.avg("temperature").alias("mean_temperature"),
                 F.stddev_samp("temperature").alias("stddev_temperature"),
                 F.regr_slope(F.col("temperature"), hours).alias("slope_per_hour"))
            .where(F.col("_n") >= min_readings).drop("_n"))


def _standardised(features: DataFrame) -> DataFrame:
    stats = features.agg(*[F.avg(c).alias(f"_m_{c}") for c in FEATURES],
                         *[F.stddev_samp(c).alias(f"_s_{c}") for c in FEATURES])
    out = features.crossJoin(stats)
    for c in FEATURES:
        sd = F.col(f"_s_{c}")
        z = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.coalesce(F.col(c), F.col(f"_m_{c}")) - F.col(f"_m_{c}")) / sd)
        out = out.withColumn(f"z_{c}", F.coalesce(z, F.lit(0.0)))
    return out.drop(*[f"_m_{c}" for c in FEATURES], *[f"_s_{c}" for c in FEATURES])


def _assign(df: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest center and its squared Euclidean distance.

    The k centers travel as one array, so that Spark can use the same compiled
    code however often they move.
    """
    squared = lambda center: sum((F.col(f"z_{c}") - center[i]) ** 2 for i, c in enumerate(FEATURES))
    each = F.transform(F.lit(centers), lambda center, i: F.struct(squared(center).alias("distance"), i.alias("cluster")))
    best = df.withColumn("_best", F.array_min(each))
    return best.withColumn("cluster", F.col("_best.cluster")).withColumn("_distance", F.col("_best.distance")).drop("_best")


def refine_clusters(z: DataFrame, centers: list[list[float]], max_refinements: int = 1000) -> DataFrame:
    """Move centers to their members' means until nothing changes.

    A center left without members moves to the device farthest from its
    own center.  Only when all devices sit on their centers can a cluster
    stay empty.  Raises RuntimeError if ``max_refinements`` don't suffice.
    """
    for _ in range(max_refinements):
        assigned = _assign(z, centers)
        # At most one row per cluster comes back to the driver.
        rows = assigned.groupBy("cluster").agg(*[F.avg(f"z_{c}").alias(c) for c in FEATURES]).collect()
        means = {r["cluster"]: [r[c] for c in FEATURES] for r in rows}
        empty = [i for i in range(len(centers)) if i not in means]
        far = assigned.where("_distance > 0").orderBy(F.desc("_distance"), "device").limit(1).collect() if empty else []
        if far:
            means[empty[0]] = [far[0][f"z_{c}"] for c in FEATURES]
        moved = max((abs(a - b) for i, m in means.items() for a, b in zip(m, centers[i])), default=0.0)
        centers = [means.get(i, c) for i, c in enumerate(centers)]
        if moved < 1e-12:
            return assigned.drop("_distance")
    raise RuntimeError(f"clusters still change after {max_refinements} refinements")


def device_profile_clusters(spark: SparkSession, root: str, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Devices grouped into ``k`` clusters of standardised (level, spread, drift) with k-means.

    Spark ML's k-means gives the start, and ``refine_clusters`` takes it to a
    fixed point, so every device ends nearest to its own cluster's mean.
    The features are stored for this while they are still held, so the messages are read once only.
    """
    features = device_features(spark, root).persist()
    z = _standardised(features).persist()
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES], outputCol="_v").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="cluster", maxIter=100).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    # With fewer distinct devices than clusters, k-means gives fewer centers.
    centers += [centers[0]] * (k - len(centers))
    devices = stored(z, f"{run_dir(spark, 'device_profiles')}/devices")
    z.unpersist()
    features.unpersist()
    return refine_clusters(devices, centers).select("device", *FEATURES, "cluster")


FORECAST_HOURS = 6
# The most recent hour's level is trusted like n readings against a prior of this many.
RECENT_PRIOR_READINGS = 5.0


# A republished reading can carry an event time this many seconds past the span.
REPUBLISH_LAG = 30


def _hourly(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("location", utc_hour("event_time").alias("hour_start"))
            .agg(F.avg("temperature").alias("m"), F.count(F.lit(1)).alias("n")))


def forecast_hours(rows: DataFrame, horizon: int) -> list:
    """The last ``horizon`` hours of the readings' span.

    The span ends REPUBLISH_LAG seconds before the greatest event time, however
    many readings the last hours hold.
    """
    last = rows.agg(shift(F.max("event_time"), -REPUBLISH_LAG).alias("end")).select(utc_hour("end").alias("last"))
    hours = last.where("last is not null").select(F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("back"), "last")
    return sorted(r[0] for r in hours.select(F.timestamp_seconds(F.unix_timestamp("last") - 3600 * F.col("back"))).collect())


def location_mean_forecast(spark: SparkSession, root: str, horizon: int = FORECAST_HOURS,
                           prior: float = RECENT_PRIOR_READINGS) -> DataFrame:
    """Forecast each location's hourly mean temperature for the last ``horizon`` hours.

    Model, fitted on the hours before the horizon only:
    forecast = level(location) + effect(hour of day), where the
    hour-of-day effect is the mean deviation of hourly means from their
    location's mean, pooled over locations, and the level shrinks the
    location's last de-seasonalised hourly mean (n readings) towards its
    long-run de-seasonalised mean with weight n / (n + prior).
    """
    rows = summaries.located(spark, root).where(F.col("location").isNotNull())
    hourly, hours = _hourly(rows), forecast_hours(rows, horizon)
    if not hours:
        return hourly.select("location", "hour_start", F.col("m").alias("forecast_temperature"))
    train = hourly.where(F.col("hour_start") < F.lit(hours[0]))
    loc_mean = train.groupBy("location").agg(F.avg("m").alias("_lm"))
    dev = train.join(loc_mean, "location").withColumn("_hod", F.hour("hour_start"))
    effects = dev.groupBy("_hod").agg(F.avg(F.col("m") - F.col("_lm")).alias("_eff"))
    adj = dev.join(effects, "_hod").withColumn("_adj", F.col("m") - F.col("_eff"))
    newest = Window.partitionBy("location").orderBy(F.desc("hour_start"))
    levels = (adj.withColumn("_r", F.row_number().over(newest))
              .groupBy("location")
              .agg(F.max(F.when(F.col("_r") == 1, F.col("_adj"))).alias("_recent"),
                   F.max(F.when(F.col("_r") == 1, F.col("n"))).alias("_rn"),
                   F.avg("_adj").alias("_long")))
    weight = F.col("_rn") / (F.col("_rn") + F.lit(prior))
    levels = levels.withColumn("_level", weight * F.col("_recent") + (F.lit(1.0) - weight) * F.col("_long"))
    targets = spark.createDataFrame([(h,) for h in hours], "hour_start timestamp")
    return (levels.select("location", "_level").crossJoin(targets)
            .withColumn("_hod", F.hour("hour_start"))
            .join(effects, "_hod", "left")
            .select("location", "hour_start",
                    (F.col("_level") + F.coalesce(F.col("_eff"), F.lit(0.0))).alias("forecast_temperature")))


# A location's record must be this many hours long before it is forecast.
WARMUP_HOURS = 24


def forecast_errors(rows: DataFrame, horizon: int = FORECAST_HOURS, warmup: int = WARMUP_HOURS,
                    prior: float = RECENT_PRIOR_READINGS) -> DataFrame:
    """Forecast every location-hour from each of the ``horizon`` origins before it, and compare.

    ``rows`` has location, event_time and temperature.  Origin o at horizon k
    forecasts the hour that starts k - 1 hours after o, from earlier hours only:

    forecast = usual(hour) + offset + w * (last - usual(last hour) - offset)

    ``usual`` is the mean over all locations at the same hour of earlier days,
    ``offset`` the location's mean distance from all locations so far, ``last`` its
    newest hourly mean, of n readings, and w = n / (n + prior).  Where no earlier day
    has that hour, the location's mean so far is the forecast.

    All are running sums over hourly means, so one pass gives every origin's model.
    """
    hour = F.floor(F.unix_timestamp("hour_start") / 3600)
    hourly = _hourly(rows.where(F.col("location").isNotNull())).withColumn("hour", hour)
    same_hour = Window.partitionBy(F.pmod("hour", F.lit(24))).orderBy("hour")
    network = (hourly.groupBy("hour").agg(F.avg("m").alias("all"))
               .withColumn("usual", F.avg("all").over(same_hour.rowsBetween(Window.unboundedPreceding, -1))))
    so_far = Window.partitionBy("location").orderBy("hour")

    def model(k: int):
        known = so_far.rangeBetween(Window.unboundedPreceding, -k)
        return F.struct(F.lit(k).alias("horizon"), F.avg("m").over(known).alias("mean"),
                        F.avg(F.col("m") - F.col("all")).over(known).alias("offset"),
                        F.last(F.struct("m", "n", F.coalesce("usual", "all").alias("usual"))).over(known).alias("last"))

    first = F.min("hour").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    each = (hourly.join(network, "hour")
            .select("location", "hour", "m", "n", "usual", first.alias("first"),
                    F.array(*[model(k) for k in range(1, horizon + 1)]).alias("models"))
            .select("*", F.explode("models").alias("of"))
            .withColumn("origin", F.col("hour") - F.col("of.horizon") + 1)
            .where(F.col("origin") >= F.col("first") + warmup))
    weight = F.col("of.last.n") / (F.col("of.last.n") + F.lit(prior))
    forecast = F.col("usual") + F.col("of.offset") + weight * (F.col("of.last.m") - F.col("of.last.usual") - F.col("of.offset"))
    return (each.select("location", F.timestamp_seconds(F.col("origin") * 3600).alias("origin"), "of.horizon",
                        F.col("n").alias("readings"), F.col("m").alias("actual_temperature"),
                        F.coalesce(forecast, "of.mean").alias("forecast_temperature"))
            .withColumn("error", F.col("forecast_temperature") - F.col("actual_temperature"))
            .withColumn("horizon_mae", F.avg(F.abs("error")).over(Window.partitionBy("location", "horizon"))))


def location_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far hourly location forecasts were off, per origin and horizon, over the whole message log."""
    return forecast_errors(summaries.located(spark, root))
