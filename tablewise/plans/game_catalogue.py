"""Video-game catalogue: cleaning, imputation, audits, score bands and platforms.

Input: ``games_raw``, the catalogue as exported: sales in Europe and Japan
and the user score are text with tokens such as ``unknown`` and ``tbd``;
genre case varies; some rows are exact copies. Platforms are skewed, so the
per-group means used for imputation are aggregated first and joined back by
broadcast after a size check, never computed in a window over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.bands import bucketize
from tablewise.functions.numbers import coerce_double, ratio
from tablewise.functions.text import replace_substring
from tablewise.operators.joins import attach_one_row
from tablewise.operators.profiling import duplicate_rows, missing_stats
from tablewise.operators.ranking import top_k
from tablewise.sources.csv import read_games_csv
from tablewise.sources.sinks import publish_table
from tablewise.sources.tables import read_table

COLUMNS = ["name", "platform", "year_of_release", "genre", "na_sales", "eu_sales", "jp_sales",
           "other_sales", "critic_score", "user_score", "rating"]
TEXT_NUMBERS = ["eu_sales", "jp_sales", "user_score"]
REGIONS = {"na": "na_sales", "eu": "eu_sales", "jp": "jp_sales", "other": "other_sales"}

# Score band labels: high, middle, low, and missing.
HIGH, MIDDLE, LOW, MISSING = "Высокая оценка", "Средняя оценка", "Низкая оценка", "Оценка отсутствует"
USER_BANDS = [(8, 10, HIGH), (3, 8, MIDDLE), (0, 3, LOW)]
CRITIC_BANDS = [(80, 100, HIGH), (30, 80, MIDDLE), (0, 30, LOW)]


def coerce(raw: DataFrame) -> DataFrame:
    """Text numbers to doubles (tokens to NULL), year to int."""
    return raw.select(*[
        coerce_double(c).alias(c) if c in TEXT_NUMBERS
        else F.col(c).cast("int").alias(c) if c == "year_of_release" else F.col(c)
        for c in COLUMNS])


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["year_of_release", "genre"])


def impute_group_mean(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Fill NULLs with the mean of the same group; known values never change.

    A group whose values are all NULL stays NULL. The group means are one row
    per group, joined back by broadcast when their count allows.
    """
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"__mean_{c}") for c in columns])
    joined = df.join(means, keys, "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"__mean_{c}")).alias(c) if c in columns
                           else F.col(c) for c in df.columns])


def clean_steps(raw: DataFrame) -> list[tuple[str, DataFrame]]:
    """The cleaning chain as named intermediate frames, in order."""
    steps = [("raw", raw)]
    df = coerce(raw)
    steps.append(("coerced", df))
    df = drop_incomplete(df)
    steps.append(("dropped_missing_year_genre", df))
    df = impute_group_mean(df, ["eu_sales", "jp_sales"], ["platform", "genre"])
    steps.append(("imputed_sales", df))
    df = df.fillna({"critic_score": -1.0, "user_score": -1.0, "rating": "N/A"})
    df = df.withColumn("genre", F.lower("genre"))
    df = df.withColumn("platform", replace_substring("platform", "WS", "PC"))
    df = df.withColumn("rating", replace_substring("rating", "K-A", "E"))
    steps.append(("normalised", df))
    df = df.distinct()
    steps.append(("deduplicated", df))
    df = df.where(F.col("year_of_release").between(2000, 2013))
    steps.append(("years_2000_2013", df))
    return steps


def clean(raw: DataFrame) -> DataFrame:
    return clean_steps(raw)[-1][1].select(*COLUMNS)


def games_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue (see ``clean_steps`` for the order of steps)."""
    return clean(read_table(spark, data_dir, "games_raw"))


def row_loss_by_step(raw: DataFrame) -> DataFrame:
    """Rows after each cleaning step and rows removed by it."""
    counts = None
    for i, (name, df) in enumerate(clean_steps(raw)):
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("step_no"), F.lit(name).alias("step"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    prev = F.lag("rows").over(Window.orderBy("step_no"))
    return counts.withColumn("removed", F.coalesce(prev - F.col("rows"), F.lit(0)))


def publish_clean_games(spark: SparkSession, data_dir: str, out_dir: str,
                        raw: DataFrame | None = None) -> dict[str, str]:
    """Write the clean catalogue and its per-step row-loss audit, replacing old copies.

    The raw catalogue is the stored table, or ``raw`` when given (for example
    the export file read by ``publish_clean_games_csv``).
    """
    raw = raw if raw is not None else read_table(spark, data_dir, "games_raw")
    return {
        "games_clean": publish_table(clean(raw), f"{out_dir}/games_clean"),
        "games_clean_audit": publish_table(row_loss_by_step(raw).coalesce(1),
                                           f"{out_dir}/games_clean_audit"),
    }


def publish_clean_games_csv(spark: SparkSession, csv_path: str, out_dir: str) -> dict[str, str]:
    """Clean the catalogue straight from its CSV export (declared text schema)."""
    return publish_clean_games(spark, "", out_dir, raw=read_games_csv(spark, csv_path))


_CLEAN_CTE = """
c AS (SELECT name, platform, CAST(year_of_release AS INTEGER) AS year_of_release, genre, na_sales,
             TRY_CAST(trim(eu_sales) AS DOUBLE) AS eu_sales, TRY_CAST(trim(jp_sales) AS DOUBLE) AS jp_sales,
             other_sales, critic_score, TRY_CAST(trim(user_score) AS DOUBLE) AS user_score, rating
      FROM games_raw),
d AS (SELECT * FROM c WHERE year_of_release IS NOT NULL AND genre IS NOT NULL),
i AS (SELECT name, platform, year_of_release, genre, na_sales,
             coalesce(eu_sales, avg(eu_sales) OVER (PARTITION BY platform, genre)) AS eu_sales,
             coalesce(jp_sales, avg(jp_sales) OVER (PARTITION BY platform, genre)) AS jp_sales,
             other_sales, critic_score, user_score, rating FROM d),
n AS (SELECT name, replace(platform, 'WS', 'PC') AS platform, year_of_release, lower(genre) AS genre,
             na_sales, eu_sales, jp_sales, other_sales, coalesce(critic_score, -1) AS critic_score,
             coalesce(user_score, -1) AS user_score, replace(coalesce(rating, 'N/A'), 'K-A', 'E') AS rating
      FROM i),
clean AS (SELECT DISTINCT * FROM n WHERE year_of_release BETWEEN 2000 AND 2013)"""

GAMES_CLEAN_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"


def games_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every raw column after numeric coercion."""
    raw = read_table(spark, data_dir, "games_raw")
    coerced = raw.select(*[coerce_double(c).alias(c) if c in TEXT_NUMBERS else F.col(c)
                           for c in COLUMNS])
    return missing_stats(coerced).select(
        "column_name", "missing", F.round("share", 4).alias("share"))


GAMES_MISSING_PROFILE_SQL = """
WITH c AS (SELECT name, platform, year_of_release, genre, na_sales,
                  TRY_CAST(trim(eu_sales) AS DOUBLE) AS eu_sales, TRY_CAST(trim(jp_sales) AS DOUBLE) AS jp_sales,
                  other_sales, critic_score, TRY_CAST(trim(user_score) AS DOUBLE) AS user_score, rating
           FROM games_raw)
SELECT column_name, missing::BIGINT AS missing, round(missing / (SELECT count(*) FROM c), 4) AS share
FROM (UNPIVOT (SELECT count(*) - count(name) AS name, count(*) - count(platform) AS platform,
                      count(*) - count(year_of_release) AS year_of_release, count(*) - count(genre) AS genre,
                      count(*) - count(na_sales) AS na_sales, count(*) - count(eu_sales) AS eu_sales,
                      count(*) - count(jp_sales) AS jp_sales, count(*) - count(other_sales) AS other_sales,
                      count(*) - count(critic_score) AS critic_score, count(*) - count(user_score) AS user_score,
                      count(*) - count(rating) AS rating FROM c)
      ON COLUMNS(*) INTO NAME column_name VALUE missing)
"""


def games_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows of the raw catalogue, before and after lower-casing genre."""
    raw = read_table(spark, data_dir, "games_raw")
    before = duplicate_rows(raw).select("rows", F.col("duplicate_rows").alias("exact_duplicates"))
    after = duplicate_rows(raw.withColumn("genre", F.lower("genre"))).select(
        F.col("duplicate_rows").alias("after_lowercase_duplicates"))
    return attach_one_row(before, after)


GAMES_DUPLICATE_AUDIT_SQL = """
SELECT (SELECT count(*) FROM games_raw)::BIGINT AS rows,
       ((SELECT count(*) FROM games_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM games_raw)))::BIGINT
         AS exact_duplicates,
       ((SELECT count(*) FROM games_raw) - (SELECT count(*) FROM (SELECT DISTINCT name, platform,
          year_of_release, lower(genre), na_sales, eu_sales, jp_sales, other_sales, critic_score,
          user_score, rating FROM games_raw)))::BIGINT AS after_lowercase_duplicates
"""


def games_row_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning, removed and percent removed."""
    raw = read_table(spark, data_dir, "games_raw")
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    after = clean(raw).agg(F.count(F.lit(1)).alias("rows_after"))
    both = attach_one_row(before, after)
    removed = F.col("rows_before") - F.col("rows_after")
    return both.select("rows_before", "rows_after", removed.alias("removed"),
                       F.round(ratio(removed * 100, F.col("rows_before")), 2).alias("removed_pct"))


GAMES_ROW_LOSS_AUDIT_SQL = f"""
WITH {_CLEAN_CTE}
SELECT (SELECT count(*) FROM games_raw)::BIGINT AS rows_before, (SELECT count(*) FROM clean)::BIGINT AS rows_after,
       ((SELECT count(*) FROM games_raw) - (SELECT count(*) FROM clean))::BIGINT AS removed,
       round(100.0 * ((SELECT count(*) FROM games_raw) - (SELECT count(*) FROM clean))
             / (SELECT count(*) FROM games_raw), 2) AS removed_pct
"""


def games_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named games per user-score and critic-score band of the clean catalogue.

    Bands are closed below and open above, so 10 and 100 fall into the
    missing band together with the -1 sentinel.
    """
    games = games_clean(spark, data_dir)
    labelled = games.select(
        "name",
        bucketize("user_score", USER_BANDS, MISSING).alias("user"),
        bucketize("critic_score", CRITIC_BANDS, MISSING).alias("critic"))
    long = labelled.unpivot(["name"], ["user", "critic"], "score_kind", "band")
    return long.groupBy("score_kind", "band").agg(F.count("name").alias("games"))


GAMES_SCORE_BANDS_SQL = f"""
WITH {_CLEAN_CTE},
b AS (SELECT name,
        CASE WHEN user_score >= 8 AND user_score < 10 THEN 'Высокая оценка'
             WHEN user_score >= 3 AND user_score < 8 THEN 'Средняя оценка'
             WHEN user_score >= 0 AND user_score < 3 THEN 'Низкая оценка' ELSE 'Оценка отсутствует' END AS u,
        CASE WHEN critic_score >= 80 AND critic_score < 100 THEN 'Высокая оценка'
             WHEN critic_score >= 30 AND critic_score < 80 THEN 'Средняя оценка'
             WHEN critic_score >= 0 AND critic_score < 30 THEN 'Низкая оценка' ELSE 'Оценка отсутствует' END AS c
      FROM clean)
SELECT 'user' AS score_kind, u AS band, count(name)::BIGINT AS games FROM b GROUP BY u
UNION ALL
SELECT 'critic', c, count(name)::BIGINT FROM b GROUP BY c
"""


def games_top_platforms(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The ``k`` platforms with the most named games, ties by platform."""
    games = games_clean(spark, data_dir)
    per = games.groupBy("platform").agg(F.count("name").alias("games"))
    return top_k(per, k, [F.desc("games"), F.asc("platform")]).select("rank_no", "platform", "games")


GAMES_TOP_PLATFORMS_SQL = f"""
WITH {_CLEAN_CTE},
p AS (SELECT platform, count(name)::BIGINT AS games FROM clean GROUP BY platform)
SELECT (row_number() OVER (ORDER BY games DESC, platform))::INTEGER AS rank_no, platform, games
FROM p ORDER BY games DESC, platform LIMIT 7
"""


def games_sales_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (platform, genre): rows, sales means, and how many NULLs get filled or stay.

    A single aggregate: a NULL is filled exactly when its group has a mean.
    """
    df = drop_incomplete(coerce(read_table(spark, data_dir, "games_raw")))
    agg = df.groupBy("platform", "genre").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("eu_sales").alias("eu_mean"), F.avg("jp_sales").alias("jp_mean"),
        F.count_if(F.col("eu_sales").isNull()).alias("eu_null"),
        F.count_if(F.col("jp_sales").isNull()).alias("jp_null"))
    zero = F.lit(0).cast("long")
    return agg.select(
        "platform", "genre", "rows", "eu_mean", "jp_mean",
        F.when(F.col("eu_mean").isNotNull(), F.col("eu_null")).otherwise(zero).alias("eu_filled"),
        F.when(F.col("eu_mean").isNull(), F.col("eu_null")).otherwise(zero).alias("eu_left"),
        F.when(F.col("jp_mean").isNotNull(), F.col("jp_null")).otherwise(zero).alias("jp_filled"),
        F.when(F.col("jp_mean").isNull(), F.col("jp_null")).otherwise(zero).alias("jp_left"))


GAMES_SALES_IMPUTE_SQL = """
WITH d AS (SELECT platform, genre, TRY_CAST(trim(eu_sales) AS DOUBLE) AS eu, TRY_CAST(trim(jp_sales) AS DOUBLE) AS jp
           FROM games_raw WHERE year_of_release IS NOT NULL AND genre IS NOT NULL)
SELECT platform, genre, count(*)::BIGINT AS rows, avg(eu) AS eu_mean, avg(jp) AS jp_mean,
       CASE WHEN avg(eu) IS NOT NULL THEN count(*) - count(eu) ELSE 0 END::BIGINT AS eu_filled,
       CASE WHEN avg(eu) IS NULL THEN count(*) - count(eu) ELSE 0 END::BIGINT AS eu_left,
       CASE WHEN avg(jp) IS NOT NULL THEN count(*) - count(jp) ELSE 0 END::BIGINT AS jp_filled,
       CASE WHEN avg(jp) IS NULL THEN count(*) - count(jp) ELSE 0 END::BIGINT AS jp_left
FROM d GROUP BY platform, genre
"""


def games_regional_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per release year and region with each region's share of the year."""
    games = games_clean(spark, data_dir)
    per_year = games.groupBy("year_of_release").agg(*[
        F.coalesce(F.sum(c), F.lit(0.0)).alias(r) for r, c in REGIONS.items()])
    total = sum((F.col(r) for r in REGIONS), F.lit(0.0))
    per_year = per_year.withColumn("__total", total)
    long = per_year.unpivot(["year_of_release", "__total"], list(REGIONS), "region", "sales")
    return long.select(
        "year_of_release", "region", "sales",
        F.when(F.col("__total") != 0, F.col("sales") / F.col("__total")).alias("share"))


GAMES_REGIONAL_SALES_BY_YEAR_SQL = f"""
WITH {_CLEAN_CTE},
y AS (SELECT year_of_release, coalesce(sum(na_sales), 0) AS na, coalesce(sum(eu_sales), 0) AS eu,
             coalesce(sum(jp_sales), 0) AS jp, coalesce(sum(other_sales), 0) AS other FROM clean GROUP BY 1),
l AS (UNPIVOT y ON na, eu, jp, other INTO NAME region VALUE sales)
SELECT l.year_of_release, l.region, l.sales,
       l.sales / nullif(y.na + y.eu + y.jp + y.other, 0) AS share
FROM l JOIN y USING (year_of_release)
"""
