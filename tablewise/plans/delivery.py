"""Delivery app user metrics from an event log.

Input: ``events`` (``event_id``, ``ts``, ``user_id``, ``event_type``,
``value``). An order is an event of type ``purchase`` and its ``value`` is
the revenue. Users map to a city through ``customer`` (``c_custkey``,
``c_nationkey``) and ``nation`` (``n_name``).

Distinct-user counts are computed as two aggregations — first per (day,
user), then per day — so a user with a third of all events is collapsed by
map-side combining before any shuffle, and several distinct counts never
multiply the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators.joins import materialize
from tablewise.sources.tables import read_table

ORDER_EVENT = "purchase"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")


def users_in_city(spark: SparkSession, data_dir: str, city: str) -> DataFrame:
    """Customer keys of one city: the nation is filtered first, then customers."""
    nations = read_table(spark, data_dir, "nation").where(F.col("n_name") == city)
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    return customers.join(nations.select(F.col("n_nationkey").alias("c_nationkey")), "c_nationkey", "left_semi").select(F.col("c_custkey").alias("user_id"))


def daily_active_users(spark: SparkSession, data_dir: str, city: str = "NATION_2",
                       start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 1, 31),
                       days: int = 10) -> DataFrame:
    """Distinct ordering users per day in one city and date range, earliest days first.

    The date range becomes a timestamp range on ``ts`` so it reaches the scan.
    """
    ev = _events(spark, data_dir).where(
        (F.col("event_type") == ORDER_EVENT)
        & (F.col("ts") >= F.lit(dt.datetime.combine(start, dt.time())))
        & (F.col("ts") < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))))
    ev = ev.select(F.to_date("ts").alias("log_date"), "user_id")
    ev = ev.join(users_in_city(spark, data_dir, city), "user_id", "left_semi")
    per_user = ev.groupBy("log_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_user.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))
    return per_day.orderBy("log_date").limit(days)


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(e.ts AS DATE) AS log_date, count(DISTINCT e.user_id)::BIGINT AS dau
FROM events e JOIN customer c ON e.user_id = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE e.event_type = 'purchase' AND n.n_name = 'NATION_2'
  AND CAST(e.ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY 1 ORDER BY 1 LIMIT 10
"""


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: active users, ordering users and their ratio."""
    ev = _events(spark, data_dir).select(
        F.to_date("ts").alias("log_date"), "user_id",
        (F.col("event_type") == ORDER_EVENT).alias("is_order"))
    per_user = ev.groupBy("log_date", "user_id").agg(
        F.max(F.col("is_order").cast("int")).alias("ordered"))
    per_day = per_user.groupBy("log_date").agg(
        F.count("user_id").alias("users"), F.sum(F.when(F.col("user_id").isNotNull(),
                                                       F.col("ordered"))).cast("long")
        .alias("buyers"))
    return per_day.where(F.col("log_date").isNotNull()).select(
        "log_date", "users", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.try_divide(F.col("buyers").cast("double"), F.col("users")).alias("rate"))


CONVERSION_RATE_SQL = """
SELECT CAST(ts AS DATE) AS log_date, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')
         / nullif(count(DISTINCT user_id), 0) AS rate
FROM events WHERE ts IS NOT NULL GROUP BY 1
"""


def average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day with orders: revenue, orders, revenue per order and per buyer."""
    ev = _events(spark, data_dir).where(F.col("event_type") == ORDER_EVENT).select(
        F.to_date("ts").alias("log_date"), "user_id", "value")
    per_user = ev.groupBy("log_date", "user_id").agg(
        F.sum("value").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    per_day = per_user.groupBy("log_date").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").cast("long").alias("orders"),
        F.count("user_id").alias("buyers"))
    return per_day.where(F.col("log_date").isNotNull()).select(
        "log_date", "revenue", "orders",
        F.try_divide(F.col("revenue"), F.col("orders")).alias("per_order"),
        F.try_divide(F.col("revenue"), F.col("buyers")).alias("per_buyer"))


AVERAGE_CHECK_SQL = """
SELECT CAST(ts AS DATE) AS log_date, sum(value) AS revenue, count(*)::BIGINT AS orders,
       sum(value) / count(*) AS per_order, sum(value) / nullif(count(DISTINCT user_id), 0) AS per_buyer
FROM events WHERE event_type = 'purchase' AND ts IS NOT NULL GROUP BY 1
"""


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordering user: orders, revenue and first and last order day."""
    ev = _events(spark, data_dir).where(F.col("event_type") == ORDER_EVENT)
    return ev.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("ltv"),
        F.to_date(F.min("ts")).alias("first_order"), F.to_date(F.max("ts")).alias("last_order"))


LIFETIME_VALUE_SQL = """
SELECT user_id, count(*)::BIGINT AS orders, sum(value) AS ltv, CAST(min(ts) AS DATE) AS first_order,
       CAST(max(ts) AS DATE) AS last_order
FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY 1
"""


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-activity cohort active again N days later.

    Events collapse to distinct (user, day) pairs first; a user's first day
    comes from a window over that user's days only, which is bounded by the
    number of days in the log.
    """
    days = _events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    days = days.groupBy("user_id", F.to_date("ts").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    days = days.withColumn("cohort_day", F.min("d").over(Window.partitionBy("user_id")))
    per = days.groupBy("cohort_day", F.datediff("d", "cohort_day").alias("day_n")).agg(
        F.count(F.lit(1)).alias("retained"))
    size = F.max(F.when(F.col("day_n") == 0, F.col("retained"))).over(
        Window.partitionBy("cohort_day"))
    return per.select("cohort_day", F.col("day_n").cast("int"), size.alias("cohort_size"),
                      "retained", (F.col("retained") / size).alias("rate"))


RETENTION_RATE_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort_day FROM d GROUP BY 1),
p AS (SELECT c.cohort_day, date_diff('day', c.cohort_day, d.d) AS day_n, count(*) AS retained
      FROM d JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_day, day_n::INTEGER AS day_n,
       (max(retained) FILTER (WHERE day_n = 0) OVER (PARTITION BY cohort_day))::BIGINT AS cohort_size,
       retained::BIGINT AS retained,
       retained / max(retained) FILTER (WHERE day_n = 0) OVER (PARTITION BY cohort_day) AS rate
FROM p
"""


def daily_active_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01
                              ) -> DataFrame:
    """Approximate distinct users per day and event type (HyperLogLog++ sketches)."""
    ev = _events(spark, data_dir)
    return ev.groupBy(F.to_date("ts").alias("log_date"), "event_type").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def order_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per day who viewed, then clicked, then purchased, each step later than the one before.

    A user's day collapses to its first view and last click and purchase, which
    decide all but the purchases; only clicks of users who may have purchased
    are read again for the first one after a view.
    """
    e = read_table(spark, data_dir, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
        & F.col("event_type").isin("view", "click", ORDER_EVENT)).select(
        "user_id", "ts", "event_type", F.to_date("ts").alias("log_date"))
    day, kind, ts = ["log_date", "user_id"], F.col("event_type"), F.col("ts")
    users = materialize(e.groupBy(*day).agg(
        F.min(F.when(kind == "view", ts)).alias("viewed"), F.max(F.when(kind == "click", ts)).alias("last_click"),
        F.max(F.when(kind == ORDER_EVENT, ts)).alias("last_order")).where("viewed IS NOT NULL"))
    maybe = users.where("last_click > viewed AND last_order > viewed").select(*day, "viewed", "last_order")
    buyers = e.where(kind == "click").join(maybe, day).where(ts > F.col("viewed")).groupBy(*day).agg(
        (F.max("last_order") > F.min("ts")).alias("bought"))
    return users.join(buyers, day, "left").groupBy("log_date").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("last_click") > F.col("viewed")).alias("clickers"),
        F.count_if("bought").alias("buyers"))


ORDER_FUNNEL_DAILY_SQL = """
WITH e AS (SELECT CAST(ts AS DATE) AS log_date, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT log_date, user_id, min(ts) AS t FROM e WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT log_date, user_id, min(e.ts) AS t FROM e JOIN v USING (log_date, user_id)
      WHERE event_type = 'click' AND e.ts > v.t GROUP BY ALL),
p AS (SELECT DISTINCT log_date, user_id FROM e JOIN c USING (log_date, user_id) WHERE event_type = 'purchase' AND e.ts > c.t)
SELECT v.log_date, count(*)::BIGINT AS viewers, count(c.user_id)::BIGINT AS clickers, count(p.user_id)::BIGINT AS buyers
FROM v LEFT JOIN c USING (log_date, user_id) LEFT JOIN p USING (log_date, user_id) GROUP BY 1
"""
