"""Delivery service: acquisition payback, active users over periods, visits and metric alarms.

Input: ``events`` (``ts``, ``user_id``, ``event_type``, ``value``), where a
``purchase`` is an order worth ``value``, and ``customer`` for acquisition.

A very active user may hold a third of all events, so events collapse to rows
per user and day, or per user and half hour, before anything is joined or
ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.plans.delivery import ORDER_EVENT
from tablewise.session import temporary_folder
from tablewise.sources.tables import read_table


def acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of winning users against their revenue per advertising channel, and the day it is earned back.

    A customer is a user won through the channel ``c_mktsegment`` for
    ``c_acctbal`` / 100. Orders of unknown users are left out; orders without a
    time count as revenue but not towards the day.
    """
    won = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("user_id"), F.col("c_mktsegment").alias("channel"), (F.coalesce("c_acctbal", F.lit(0.0)) / 100).alias("cost"))
    orders = read_table(spark, data_dir, "events").where((F.col("event_type") == ORDER_EVENT) & F.col("user_id").isNotNull())
    days = orders.groupBy("user_id", F.to_date("ts").alias("day")).agg(F.sum(F.coalesce("value", F.lit(0.0))).alias("revenue"))
    channels = won.groupBy("channel").agg(F.count(F.lit(1)).alias("users"), F.sum("cost").alias("cost"))
    earned = days.join(won, "user_id").groupBy("channel", "day").agg(F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dated = F.when(F.col("day").isNotNull(), F.col("revenue"))
    earned = earned.withColumn("so_far", F.sum(dated).over(so_far))
    both = channels.withColumnRenamed("channel", "c").join(earned, F.col("c").eqNullSafe(F.col("channel")), "left")
    revenue = F.sum(F.coalesce("revenue", F.lit(0.0)))
    paid = F.col("cost") > 0
    return both.groupBy(F.col("c").alias("channel"), "users", "cost").agg(
        revenue.alias("revenue"), F.min(F.when(F.col("so_far") >= F.col("cost"), F.col("day"))).alias("day")).select(
        "channel", "users", "cost", "revenue", F.when(paid, F.col("revenue") / F.col("cost")).alias("payback"), F.when(paid, F.col("day")).alias("payback_date"))


ACQUISITION_PAYBACK_SQL = """
WITH c AS (SELECT c_mktsegment AS channel, count(*)::BIGINT AS users, sum(coalesce(c_acctbal, 0) / 100) AS cost FROM customer GROUP BY 1),
e AS (SELECT c_mktsegment AS channel, CAST(ts AS DATE) AS day, sum(coalesce(value, 0)) AS revenue
      FROM events JOIN customer ON user_id = c_custkey WHERE event_type = 'purchase' GROUP BY 1, 2),
r AS (SELECT *, sum(revenue) OVER (PARTITION BY channel ORDER BY day) AS so_far FROM e WHERE day IS NOT NULL)
SELECT channel, users, cost, coalesce((SELECT sum(revenue) FROM e WHERE e.channel IS NOT DISTINCT FROM c.channel), 0) AS revenue,
       CASE WHEN cost > 0 THEN coalesce((SELECT sum(revenue) FROM e WHERE e.channel IS NOT DISTINCT FROM c.channel), 0) / cost END AS payback,
       CASE WHEN cost > 0 THEN (SELECT min(day) FROM r WHERE r.channel IS NOT DISTINCT FROM c.channel AND so_far >= cost) END AS payback_date
FROM c
"""


# --- active users over any period -------------------------------------------------------

SKETCH_BITS = 14  # of 2^14 registers: about 0.8 % standard error, at most 16 KB a day


def store_daily_users(events: DataFrame, path: str) -> None:
    """Write one summary of active users per day of ``events``; days written before are replaced.

    A summary is a sketch of distinct user ids. ``events`` must hold each of
    its days whole; other days at ``path`` stay as they are.
    """
    active = events.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy(F.to_date("ts").alias("log_date")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    active.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(path)


def active_users(spark: SparkSession, path: str, periods: dict[str, int]) -> DataFrame:
    """Estimated distinct users of the last days before and on every stored date.

    ``periods`` maps each output column to its number of days. Only the stored
    summaries are read.
    """
    days = spark.read.schema("users binary, log_date date").parquet(path)
    reach = F.explode(F.sequence(F.lit(0), F.lit(max(periods.values()) - 1)))
    lent = days.select("log_date", "users", reach.alias("ago")).select(F.date_add("log_date", F.col("ago")).alias("log_date"), "users", "ago")
    merged = lent.join(days.select("log_date"), "log_date", "left_semi").groupBy("log_date").agg(*[
        F.hll_union_agg(F.when(F.col("ago") < n, F.col("users"))).alias(name) for name, n in periods.items()])
    return merged.select("log_date", *[F.hll_sketch_estimate(name).alias(name) for name in periods])


def active_users_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly (7 days) and monthly (30 days) active users from stored daily summaries."""
    path = temporary_folder(spark, "daily_users")
    store_daily_users(read_table(spark, data_dir, "events"), path)
    return active_users(spark, path, {"dau": 1, "wau": 7, "mau": 30})


# --- visits -------------------------------------------------------------------------------

IDLE_MINUTES = 30


def visits(events: DataFrame) -> DataFrame:
    """One row per visit: ``user_id``, ``started``, ``ended`` and whether it has an order.

    A visit ends after half an hour without an event. Events in the same half
    hour of the clock always share a visit, so they collapse to one row before
    a user's rows are put in order.
    """
    half = F.floor(F.minute("ts") / IDLE_MINUTES)
    blocks = events.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id", F.date_trunc("hour", "ts").alias("hour"), half.alias("half")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.max(F.coalesce(F.col("event_type") == ORDER_EVENT, F.lit(False))).alias("ordered"))
    order = Window.partitionBy("user_id").orderBy("first")
    idle = F.col("first") >= F.lag("last").over(order) + F.expr(f"INTERVAL {IDLE_MINUTES} MINUTES")
    blocks = blocks.withColumn("new", F.coalesce(idle, F.lit(True)).cast("int"))
    return blocks.withColumn("visit", F.sum("new").over(order)).groupBy("user_id", "visit").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.max("ordered").alias("ordered")).drop("visit")


def visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that start on each date, and how many of them have an order, even after midnight."""
    per_day = visits(read_table(spark, data_dir, "events")).groupBy(F.to_date("started").alias("log_date")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("ordered").alias("ordering_visits"))
    return per_day.withColumn("rate", F.col("ordering_visits") / F.col("visits"))


VISIT_CONVERSION_SQL = """
WITH e AS (SELECT user_id, ts, event_type, coalesce(ts >= lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS new
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM e),
v AS (SELECT min(ts)::DATE AS log_date, coalesce(bool_or(event_type = 'purchase'), false) AS ordered FROM n GROUP BY user_id, visit)
SELECT log_date, count(*)::BIGINT AS visits, count(*) FILTER (WHERE ordered)::BIGINT AS ordering_visits,
       count(*) FILTER (WHERE ordered) / count(*) AS rate FROM v GROUP BY 1
"""


# --- unusual days --------------------------------------------------------------------------

def flag_unusual(daily: DataFrame, days: int = 14, least_values: int = 7) -> DataFrame:
    """Judge every ``value`` of a ``metric`` by the quartiles of the calendar days before it.

    Adds the limits ``low`` and ``high``, 1.5 interquartile ranges beyond the
    quartiles, and ``anomaly``. Fewer than ``least_values`` values give NULL.
    Later days never change a verdict.
    """
    number = F.datediff("log_date", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("metric").orderBy(number).rangeBetween(-days, -1)
    known = daily.withColumns({"q1": F.percentile("value", F.lit(0.25)).over(before), "q3": F.percentile("value", F.lit(0.75)).over(before),
                               "n": F.count("value").over(before)})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    enough = F.col("n") >= least_values
    limits = known.select("log_date", "metric", "value", F.when(enough, F.col("q1") - reach).alias("low"), F.when(enough, F.col("q3") + reach).alias("high"))
    return limits.withColumn("anomaly", (F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))


def delivery_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which ordering users, conversion or average check leave their usual range."""
    events = read_table(spark, data_dir, "events").where("user_id IS NOT NULL AND ts IS NOT NULL")
    order = F.coalesce(F.col("event_type") == ORDER_EVENT, F.lit(False))
    users = events.groupBy(F.to_date("ts").alias("log_date"), "user_id").agg(
        F.max(order).alias("ordered"), F.sum(F.when(order, F.coalesce("value", F.lit(0.0)))).alias("spent"))
    buyers, spent = F.count_if("ordered").cast("double"), F.coalesce(F.sum("spent"), F.lit(0.0))
    per_day = users.groupBy("log_date").agg(buyers.alias("dau"), (buyers / F.count(F.lit(1))).alias("conversion"), F.try_divide(spent, buyers).alias("average_check"))
    return flag_unusual(per_day.unpivot("log_date", ["dau", "conversion", "average_check"], "metric", "value"))


DELIVERY_METRIC_ANOMALIES_SQL = """
WITH d AS (SELECT ts::DATE AS log_date, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
                  coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS spent
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
m AS (SELECT log_date, 'dau' AS metric, buyers::DOUBLE AS value FROM d UNION ALL SELECT log_date, 'conversion', buyers / users FROM d
      UNION ALL SELECT log_date, 'average_check', spent / nullif(buyers, 0) FROM d),
q AS (SELECT a.log_date, a.metric, a.value, count(b.value) AS n, quantile_cont(b.value, 0.25) AS q1, quantile_cont(b.value, 0.75) AS q3
      FROM m a LEFT JOIN m b ON a.metric = b.metric AND b.log_date BETWEEN a.log_date - 14 AND a.log_date - 1 GROUP BY ALL),
l AS (SELECT *, CASE WHEN n >= 7 THEN q1 - 1.5 * (q3 - q1) END AS low, CASE WHEN n >= 7 THEN q3 + 1.5 * (q3 - q1) END AS high FROM q)
SELECT log_date, metric, value, low, high, value < low OR value > high AS anomaly FROM l
"""
