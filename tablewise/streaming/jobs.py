"""Streaming jobs: hourly purchases, daily active users, monthly listings.

Hours and days are written once, when the watermark has passed them, so the
output table only grows by finished periods. Its readers count the periods
after them from the source, with the same functions that the stream runs on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewise.functions.dates import add_days_half_up
from tablewise.sources.tables import SCHEMAS, read_table, table_path
from tablewise.session import run_folder


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream path for a stored table: a glob, since the stream source
    lists files under a folder or pattern rather than opening one file."""
    return table_path(data_dir, name) + "*"


def clock_time(c: str) -> Column:
    """A zone-less timestamp as the instant that shows the same clock in UTC, to the second.

    Windows over it begin at full hours and midnights of the clock, whatever
    the session's time zone.
    """
    return F.timestamp_seconds(F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long") * 86400
                               + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c))


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


# --- purchases per hour ---------------------------------------------------------------

HOURS = "window_start timestamp_ntz, window_end timestamp_ntz, purchases long, buyers long, revenue double"


def _per_hour(unique: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue of every hour; players are combined first, so a busy one is no burden."""
    hour = F.date_trunc("hour", "purchased_at").cast("timestamp_ntz").alias("window_start")
    players = unique.groupBy(F.window("clock", "1 hour").alias("w"), hour, "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
    hours = players.groupBy(F.window("w", "1 hour"), "window_start").agg(
        F.sum("n").alias("purchases"), F.count("id").alias("buyers"), F.sum("revenue").alias("revenue"))
    return hours.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "purchases", "buyers", "revenue")


def start_hourly_purchases(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           lateness: str = "4 days", available_now: bool = True
                           ) -> StreamingQuery:
    """Append every finished hour of a purchase stream to a table.

    An hour is finished when purchases ``lateness`` newer have been seen; rows
    that arrive later still are dropped. Redeliveries, which repeat a
    ``transaction_id``, count once.
    """
    stream = spark.readStream.schema(SCHEMAS["game_purchases"]).parquet(source).withColumn("clock", clock_time("purchased_at"))
    unique = stream.withWatermark("clock", lateness).dropDuplicatesWithinWatermark(["transaction_id"])
    return _start(_per_hour(unique).writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint, available_now)


def hourly_purchases(spark: SparkSession, out_path: str, source: str) -> DataFrame:
    """Purchases, distinct buyers and revenue per hour: finished hours as written, later ones from ``source``."""
    finished = spark.read.schema(HOURS).parquet(out_path)
    until = finished.agg(F.max("window_end")).first()[0]
    rows = spark.read.schema(SCHEMAS["game_purchases"]).parquet(source).where("purchased_at IS NOT NULL")
    if until is not None:
        rows = rows.where(F.col("purchased_at") >= F.lit(until))
    still_open = rows.dropDuplicates(["transaction_id"]).withColumn("clock", clock_time("purchased_at"))
    return finished.unionByName(_per_hour(still_open))


def purchases_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly purchase stream over the purchases table, then read the result."""
    folder, source = run_folder(spark, "purchases_hourly"), stream_source(data_dir, "game_purchases")
    start_hourly_purchases(spark, source, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return hourly_purchases(spark, f"{folder}/out", source)


PURCHASES_HOURLY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM game_purchases)
SELECT date_trunc('hour', purchased_at) AS window_start,
       date_trunc('hour', purchased_at) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS purchases, count(DISTINCT id)::BIGINT AS buyers, sum(amount) AS revenue
FROM t GROUP BY 1, 2
"""


# --- daily active users per city -------------------------------------------------------

DAYS = "city string, log_date date, dau long"


def _per_day(orders: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Distinct ordering users per city and day.

    Orders are combined per user and day before the user's city is looked up;
    users without a customer keep a NULL city.
    """
    users = orders.groupBy(F.window("clock", "1 day").alias("w"), F.to_date("ts").alias("log_date"), "user_id").agg(F.count(F.lit(1)).alias("orders"))
    cities = customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left").select(
        F.col("c_custkey").alias("user_id"), F.col("n_name").alias("city"))
    return users.join(cities, "user_id", "left").groupBy(F.window("w", "1 day"), "log_date", "city").agg(
        F.count("user_id").alias("dau")).select("city", "log_date", "dau")


def _orders(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == "purchase") & F.col("ts").isNotNull()).withColumn("clock", clock_time("ts"))


def start_daily_active_users(spark: SparkSession, source: str, customers: DataFrame,
                             nations: DataFrame, out_path: str, checkpoint: str,
                             lateness: str = "1 day", available_now: bool = True
                             ) -> StreamingQuery:
    """Append the ordering users per city of every finished day of an event stream to a table.

    A day is finished when orders ``lateness`` newer than its end have been
    seen; orders that arrive later still are dropped.
    """
    orders = _orders(spark.readStream.schema(SCHEMAS["events"]).parquet(source)).withWatermark("clock", lateness)
    days = _per_day(orders, customers, nations)
    return _start(days.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint, available_now)


def daily_active_users_by_city(spark: SparkSession, out_path: str, source: str, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Ordering users per city and day: finished days as written, later ones from ``source``."""
    finished = spark.read.schema(DAYS).parquet(out_path)
    last = finished.agg(F.max("log_date")).first()[0]
    events = spark.read.schema(SCHEMAS["events"]).parquet(source)
    if last is not None:
        events = events.where(F.col("ts") >= F.date_add(F.lit(last), 1).cast("timestamp_ntz"))
    return finished.unionByName(_per_day(_orders(events), customers, nations))


def daily_active_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily-active-users stream over the event table, then read the result."""
    folder, source = run_folder(spark, "daily_active_users"), stream_source(data_dir, "events")
    known = [read_table(spark, data_dir, name) for name in ("customer", "nation")]
    start_daily_active_users(spark, source, *known, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return daily_active_users_by_city(spark, f"{folder}/out", source, *known)


DAILY_ACTIVE_USERS_STREAM_SQL = """
SELECT n.n_name AS city, CAST(e.ts AS DATE) AS log_date, count(DISTINCT e.user_id)::BIGINT AS dau
FROM events e LEFT JOIN customer c ON e.user_id = c.c_custkey LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE e.event_type = 'purchase' AND e.ts IS NOT NULL GROUP BY 1, 2
"""


# --- listings published and removed per month ------------------------------------------

def start_monthly_listings(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep running counts of listings published and removed per calendar month.

    An advert counts as published in its publication month and as removed in
    the month of its removal day, when it has one. Every micro-batch writes all
    months, which are few, in place of the batch before the last.
    """
    stream = spark.readStream.schema(SCHEMAS["adverts"]).parquet(source)
    removed_on = add_days_half_up("first_day_exposition", "days_exposition")
    events = stream.select(F.explode(F.array(
        F.struct(F.trunc("first_day_exposition", "month").alias("month_start"),
                 F.lit(1).alias("published"), F.lit(0).alias("removed")),
        F.struct(F.trunc(removed_on, "month").alias("month_start"),
                 F.lit(0).alias("published"), F.lit(1).alias("removed")))).alias("e"))
    events = events.select("e.*").where(F.col("month_start").isNotNull())
    counts = events.groupBy("month_start").agg(
        F.sum("published").cast("long").alias("published"),
        F.sum("removed").cast("long").alias("removed"))

    def write(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("overwrite").parquet(f"{out_path}/turn={number % 2}")

    return _start(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def monthly_listings(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest counts; the older ones beside them may be replaced while this reads."""
    written = spark.read.option("ignoreMissingFiles", True).parquet(out_path)
    return written.where(F.col("batch") == written.select(F.max("batch")).scalar()).drop("batch", "turn")


def listing_removals_monthly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly listings stream over the advert table, then read the result."""
    folder = run_folder(spark, "monthly_listings")
    q = start_monthly_listings(spark, stream_source(data_dir, "adverts"), f"{folder}/out",
                               f"{folder}/checkpoint")
    q.awaitTermination()
    return monthly_listings(spark, f"{folder}/out")


LISTING_REMOVALS_MONTHLY_SQL = """
WITH e AS (SELECT date_trunc('month', first_day_exposition)::DATE AS m, 1 AS p, 0 AS r FROM adverts
           UNION ALL
           SELECT date_trunc('month', first_day_exposition + CAST(floor(days_exposition + 0.5) AS INTEGER))::DATE, 0, 1
           FROM adverts WHERE days_exposition IS NOT NULL)
SELECT m AS month_start, sum(p)::BIGINT AS published, sum(r)::BIGINT AS removed FROM e GROUP BY 1
"""
