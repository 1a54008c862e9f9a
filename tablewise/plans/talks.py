"""Talks dashboard metrics over conferences, talks and speakers.

The stand-in tables: ``nation`` are the conferences (``n_nationkey``,
``n_name``), their ``region`` is the country, ``orders`` are the talks
(``o_orderkey`` the talk, ``o_custkey`` the speaker, ``o_orderpriority`` the
main tag, ``o_totalprice / 1000`` the duration in seconds, ``o_orderdate``
the film date) and a talk belongs to its speaker's conference
(``customer.c_nationkey``). Views, laughter and applause are derived from
the keys. Talks are the large table; speakers and conferences are joined to
them as small tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.joins import attach_one_row, null_safe_join
from tablewise.operators.ranking import top_k
from tablewise.sources.tables import read_table


def talks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talk rows with the dashboard's measures."""
    o = read_table(spark, data_dir, "orders")
    return o.select(
        F.col("o_orderkey").alias("talk_id"), F.col("o_custkey").alias("speaker"),
        F.col("o_orderpriority").alias("tag"),
        (F.col("o_totalprice") / 1000.0).alias("duration"),
        F.to_date("o_orderdate").alias("film_date"),
        (F.col("o_orderkey") % 100000).alias("views"),
        (F.col("o_orderkey") % 997).alias("laughter"),
        (F.col("o_custkey") % 50).alias("applause"))


def conferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conference with its country (small tables)."""
    n = read_table(spark, data_dir, "nation")
    r = read_table(spark, data_dir, "region")
    return n.join(r, n.n_regionkey == r.r_regionkey, "left").select(
        F.col("n_nationkey").alias("conf_id"), F.col("n_name").alias("conference"),
        F.col("r_name").alias("country"))


def talks_with_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talks joined to their speaker's conference; talks of unknown speakers drop out."""
    speakers = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("speaker"), F.col("c_nationkey").alias("conf_id"))
    t = talks(spark, data_dir).join(speakers, "speaker", "inner")
    return t.join(conferences(spark, data_dir), "conf_id", "inner")


def talk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: conferences, talks, speakers, tags, speakers per conference, mean duration."""
    t = talks(spark, data_dir)
    confs = read_table(spark, data_dir, "nation").select(F.count(F.lit(1))).scalar()
    speakers = t.groupBy("speaker").agg(F.count(F.lit(1))).select(F.count("speaker")).scalar()
    tags = t.groupBy("tag").agg(F.count(F.lit(1))).select(F.count("tag")).scalar()
    out = t.agg(F.count(F.lit(1)).alias("talks"), F.avg("duration").alias("mean_duration"))
    return out.select(confs.alias("conferences"), "talks", speakers.alias("speakers"),
                      tags.alias("tags"),
                      F.try_divide(speakers.cast("double"), confs).alias("speakers_per_conference"),
                      "mean_duration")


TALK_KPIS_SQL = """
SELECT (SELECT count(*) FROM nation)::BIGINT AS conferences, count(*)::BIGINT AS talks,
       count(DISTINCT o_custkey)::BIGINT AS speakers, count(DISTINCT o_orderpriority)::BIGINT AS tags,
       count(DISTINCT o_custkey) / (SELECT count(*) FROM nation) AS speakers_per_conference,
       avg(o_totalprice / 1000.0) AS mean_duration
FROM orders
"""


def talk_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and conference rows of mean duration, max views, applause and speakers.

    Talks are first reduced to one row per (conference, speaker); a rollup
    over that small table gives both levels. Conferences (and countries)
    without talks appear with NULL metrics and 0 speakers.
    """
    t = talks_with_conference(spark, data_dir)
    per_speaker = t.groupBy("country", "conference", "speaker").agg(
        F.sum("duration").alias("dur"), F.count("duration").alias("n"),
        F.max("views").alias("views"), F.sum("applause").alias("applause"))
    rolled = per_speaker.rollup("country", "conference").agg(
        F.grouping_id().alias("gid"),
        (F.sum("dur") / F.sum("n")).alias("mean_duration"),
        F.max("views").alias("max_views"), F.sum("applause").cast("long").alias("applause"),
        F.count_distinct("speaker").alias("speakers"))
    rolled = rolled.where(F.col("gid") < 3).select(
        F.when(F.col("gid") == 0, F.lit("conference")).otherwise(F.lit("country")).alias("level"),
        "country", "conference", "mean_duration", "max_views", "applause", "speakers")
    c = conferences(spark, data_dir)
    levels = (c.select(F.lit("conference").alias("level"), "country", "conference").distinct()
              .unionByName(c.select(F.lit("country").alias("level"), "country",
                                    F.lit(None).cast("string").alias("conference")).distinct()))
    out = null_safe_join(levels, rolled, ["level", "country", "conference"], "left")
    return out.select("level", "country", "conference", "mean_duration", "max_views",
                      "applause", F.coalesce("speakers", F.lit(0)).cast("long").alias("speakers"))


TALK_DRILLDOWN_SQL = """
WITH conf AS (SELECT n.n_nationkey AS conf_id, n.n_name AS conference, r.r_name AS country
              FROM nation n LEFT JOIN region r ON n.n_regionkey = r.r_regionkey),
t AS (SELECT o.o_custkey AS speaker, o.o_totalprice / 1000.0 AS duration, o.o_orderkey % 100000 AS views,
             o.o_custkey % 50 AS applause, conf.conference, conf.country
      FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN conf ON c.c_nationkey = conf.conf_id),
cl AS (SELECT conf.country, conf.conference, avg(duration) AS mean_duration, max(views)::BIGINT AS max_views,
              sum(applause)::BIGINT AS applause, count(DISTINCT speaker)::BIGINT AS speakers
       FROM (SELECT DISTINCT country, conference FROM conf) conf
              LEFT JOIN t ON t.conference = conf.conference AND t.country IS NOT DISTINCT FROM conf.country
       GROUP BY 1, 2),
co AS (SELECT cc.country, avg(duration) AS mean_duration, max(views)::BIGINT AS max_views,
              sum(applause)::BIGINT AS applause, count(DISTINCT speaker)::BIGINT AS speakers
       FROM (SELECT DISTINCT country FROM conf) cc LEFT JOIN t ON t.country IS NOT DISTINCT FROM cc.country
       GROUP BY 1)
SELECT 'conference' AS level, country, conference, mean_duration, max_views, applause, speakers FROM cl
UNION ALL
SELECT 'country', country, NULL, mean_duration, max_views, applause, speakers FROM co
"""


def talk_top_funniest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` talks with the most laughter, ties by talk id."""
    t = talks(spark, data_dir)
    return top_k(t, k, [F.desc("laughter"), F.asc("talk_id")]).select(
        "rank_no", "talk_id", F.col("laughter").cast("long").alias("laughter"))


TALK_TOP_FUNNIEST_SQL = """
SELECT (row_number() OVER (ORDER BY o_orderkey % 997 DESC, o_orderkey))::INTEGER AS rank_no,
       o_orderkey AS talk_id, (o_orderkey % 997)::BIGINT AS laughter
FROM orders ORDER BY laughter DESC, talk_id LIMIT 10
"""


def talk_top_tags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tags with most talks, with summed views, laughter and applause."""
    t = talks(spark, data_dir)
    per = t.groupBy("tag").agg(
        F.count(F.lit(1)).alias("talks"), F.sum("views").cast("long").alias("views"),
        F.sum("laughter").cast("long").alias("laughter"),
        F.sum("applause").cast("long").alias("applause"))
    return top_k(per, k, [F.desc("talks"), F.asc_nulls_last("tag")], rank_col=None)


TALK_TOP_TAGS_SQL = """
SELECT o_orderpriority AS tag, count(*)::BIGINT AS talks, sum(o_orderkey % 100000)::BIGINT AS views,
       sum(o_orderkey % 997)::BIGINT AS laughter, sum(o_custkey % 50)::BIGINT AS applause
FROM orders GROUP BY 1 ORDER BY talks DESC, tag NULLS LAST LIMIT 20
"""


def talk_applause_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total applause and talks per speaker occupation, most applause first."""
    t = talks(spark, data_dir)
    per_speaker = t.groupBy("speaker").agg(
        F.sum("applause").alias("applause"), F.count(F.lit(1)).alias("talks"))
    occ = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("speaker"), F.col("c_mktsegment").alias("occupation"))
    joined = per_speaker.join(occ, "speaker", "inner")
    return joined.groupBy("occupation").agg(
        F.sum("applause").cast("long").alias("applause"),
        F.sum("talks").cast("long").alias("talks")).orderBy(F.desc("applause"), "occupation")


TALK_APPLAUSE_BY_OCCUPATION_SQL = """
SELECT c.c_mktsegment AS occupation, sum(o.o_custkey % 50)::BIGINT AS applause, count(*)::BIGINT AS talks
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey GROUP BY 1
"""


def talk_details(spark: SparkSession, data_dir: str, country: str | None = None,
                 conference: str | None = None, tag: str | None = None,
                 date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Talk rows under optional selectors; a selector left as None matches everything.

    Tag and dates filter the talks scan itself. Talks without a known speaker
    or conference stay unless a country or conference is selected.
    """
    t = talks(spark, data_dir)
    if tag is not None:
        t = t.where(F.col("tag") == tag)
    if date_from is not None:
        t = t.where(F.col("film_date") >= F.lit(date_from))
    if date_to is not None:
        t = t.where(F.col("film_date") <= F.lit(date_to))
    confs = conferences(spark, data_dir)
    speakers = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("speaker"), F.col("c_nationkey").alias("conf_id"))
    rows = t.join(speakers, "speaker", "left").join(confs, "conf_id", "left")
    if country is not None:
        rows = rows.where(F.col("country") == country)
    if conference is not None:
        rows = rows.where(F.col("conference") == conference)
    return rows.select("talk_id", "country", "conference", "tag", "film_date", "duration",
                       "speaker")


TALK_DETAILS_SQL = """
SELECT o.o_orderkey AS talk_id, r.r_name AS country, n.n_name AS conference, o.o_orderpriority AS tag,
       CAST(o.o_orderdate AS DATE) AS film_date, o.o_totalprice / 1000.0 AS duration, o.o_custkey AS speaker
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
"""


def talk_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talks, their share and mean views per spoken language, ignoring case and outer white space."""
    t = read_table(spark, data_dir, "talks")
    name = F.lower(F.regexp_replace("language_sp", r"(?U)^\s+|\s+$", ""))
    per = t.groupBy(F.when(name != "", name).alias("language")).agg(
        F.count(F.lit(1)).alias("talks"), F.avg("views_count").alias("mean_views"))
    total = per.agg(F.sum("talks").alias("total"))
    return attach_one_row(per, total).select(
        "language", "talks", (F.col("talks") / F.col("total")).alias("share"), "mean_views")


TALK_LANGUAGE_MIX_SQL = """
SELECT nullif(lower(trim(language_sp)), '') AS language, count(*)::BIGINT AS talks,
       count(*) / sum(count(*)) OVER () AS share, avg(views_count) AS mean_views
FROM talks GROUP BY 1
"""
