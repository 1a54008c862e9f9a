"""Startup funding: cleaning, market tiers, outliers, growth and returns.

Inputs: ``startup_investments``, the raw export (text amounts with
irregular digit grouping, text dates with junk, padded market names, exact
copies) and ``funding_returns``, a fixed table of yearly returns per funding
type in millions. Markets are heavily skewed, so market-level statistics are
aggregated first and joined back as small tables, and the quartiles behind the
outlier rule use the skew-safe exact quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import coerce_timestamp, midpoint_timestamp
from tablewise.functions.numbers import clip, parse_grouped_number
from tablewise.functions.text import normalize_column_names, strip
from tablewise.operators.distribution import box_stats, equal_width_histogram, iqr_outlier_flags
from tablewise.operators.joins import attach_one_row, materialize
from tablewise.operators.profiling import nullity_correlation
from tablewise.operators.quantiles import exact_quantiles
from tablewise.operators.ranking import top_k
from tablewise.sources.sinks import publish_table
from tablewise.sources.archives import read_zipped_csv
from tablewise.sources.tables import FUNDING_TYPES, SCHEMAS, read_table

DATE_COLUMNS = ["founded_at", "first_funding_at", "mid_funding_at", "last_funding_at"]
TEXT_COLUMNS = ["name", "homepage_url", "category_list", "market", "status", "country_code",
                "state_code", "region", "city"]
NOT_DISCLOSED = "n/d"

# Duration groups: a single round, rounds within a year, rounds over more than a year.
SINGLE_ROUND = "Единичное финансирование"
WITHIN_YEAR = "Срок финансирования до года"
OVER_YEAR = "Срок финансирования более года"

# Market tiers by company count: above MASS_ABOVE is mass, above NICHE_UP_TO is mid.
MASS_ABOVE, NICHE_UP_TO = 120, 35
MIN_YEAR_COMPANIES = 50
RETURNS_EPSILON = 1e-6


def coerce_raw(raw: DataFrame) -> DataFrame:
    """Normalised names; amount parsed; dates to midnight timestamps, junk to NULL."""
    df = raw.toDF(*normalize_column_names(raw.columns))
    return df.select(*[
        parse_grouped_number(c).alias(c) if c == "funding_total_usd"
        else coerce_timestamp(c).alias(c) if c in DATE_COLUMNS else F.col(c)
        for c in df.columns])


def clean_steps(raw: DataFrame) -> list[tuple[str, DataFrame]]:
    """The cleaning chain as named intermediate frames, in order."""
    steps = [("raw", raw)]
    df = coerce_raw(raw)
    steps.append(("coerced", df))
    df = df.fillna({c: NOT_DISCLOSED for c in TEXT_COLUMNS})
    steps.append(("text_sentinels", df))
    df = df.distinct()
    steps.append(("deduplicated", df))
    df = df.where(F.col("funding_total_usd").isNotNull())
    steps.append(("dropped_missing_amount", df))
    df = df.withColumn("mid_funding_at", F.coalesce(
        "mid_funding_at", midpoint_timestamp("first_funding_at", "last_funding_at")))
    steps.append(("imputed_mid_date", df))
    return steps


def clean(raw: DataFrame) -> DataFrame:
    return clean_steps(raw)[-1][1]


def startups_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean startup table, all 40 columns."""
    return clean(read_table(spark, data_dir, "startup_investments"))


def rows_removed_by_step(raw: DataFrame) -> DataFrame:
    """Rows after each cleaning step and rows removed by it."""
    counts = None
    for i, (name, df) in enumerate(clean_steps(raw)):
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("step_no"), F.lit(name).alias("step"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    prev = F.lag("rows").over(Window.orderBy("step_no"))
    return counts.withColumn("removed", F.coalesce(prev - F.col("rows"), F.lit(0)))


def publish_clean_startups(spark: SparkSession, data_dir: str, out_dir: str,
                           raw: DataFrame | None = None) -> dict[str, str]:
    """Write the clean table and the per-step row report, replacing old copies.

    The raw export is the stored table, or ``raw`` when given (for example the
    archives read by ``publish_clean_startups_archives``).
    """
    raw = raw if raw is not None else read_table(spark, data_dir, "startup_investments")
    return {
        "startups_clean": publish_table(clean(raw), f"{out_dir}/startups_clean"),
        "startups_clean_steps": publish_table(rows_removed_by_step(raw).coalesce(1),
                                              f"{out_dir}/startups_clean_steps"),
    }


def publish_clean_startups_archives(spark: SparkSession, archive_path: str, out_dir: str
                                    ) -> dict[str, str]:
    """Clean the export straight from its ZIP archives of ``;``-separated files."""
    raw = read_zipped_csv(spark, archive_path, SCHEMAS["startup_investments"])
    return publish_clean_startups(spark, "", out_dir, raw=raw)


def _date_sql(c: str) -> str:
    d = f"try_strptime(trim({c}), '%Y-%m-%d')"
    return (f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND {d} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN {d} END")


_OTHER = ["funding_rounds", "participants", "founded_month", "founded_quarter", "founded_year"]
_COERCED_SELECT = ", ".join(
    [f"coalesce({c}, 'n/d') AS {c}" for c in ["name", "homepage_url", "category_list", "market"]]
    + ["TRY_CAST(replace(trim(funding_total_usd), ',', '') AS DOUBLE) AS funding_total_usd"]
    + [f"coalesce({c}, 'n/d') AS {c}" for c in ["status", "country_code", "state_code",
                                                 "region", "city"]]
    + ["funding_rounds", "participants", f"{_date_sql('founded_at')} AS founded_at",
       "founded_month", "founded_quarter", "founded_year"]
    + [f"{_date_sql(c)} AS {c}" for c in ["first_funding_at", "mid_funding_at", "last_funding_at"]]
    + FUNDING_TYPES + [f"round_{c}" for c in "abcdefgh"])
_CLEAN_CTE = f"""
s0 AS (SELECT DISTINCT {_COERCED_SELECT} FROM startup_investments),
clean AS (SELECT * REPLACE (coalesce(mid_funding_at, first_funding_at
                  + to_hours(12 * date_diff('day', first_funding_at, last_funding_at))) AS mid_funding_at)
          FROM s0 WHERE funding_total_usd IS NOT NULL)"""

STARTUPS_CLEAN_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"


def duration_group(rounds, first, last):
    """Single round, rounds within 365 days, or over longer; NULL otherwise."""
    days = F.datediff(last, first)
    return (F.when(rounds == 1, F.lit(SINGLE_ROUND))
            .when((rounds > 1) & (days <= 365), F.lit(WITHIN_YEAR))
            .when((rounds > 1) & (days > 365), F.lit(OVER_YEAR)))


def funding_duration_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and money per funding-duration group with their shares."""
    df = startups_clean(spark, data_dir).withColumn("funding_group", duration_group(
        F.col("funding_rounds"), F.col("first_funding_at"), F.col("last_funding_at")))
    agg = df.where(F.col("funding_group").isNotNull()).groupBy("funding_group").agg(
        F.count(F.lit(1)).alias("count"), F.sum("funding_total_usd").alias("total_funding"))
    every = Window.partitionBy(F.lit(0))
    return agg.select("funding_group", "count", "total_funding",
                      (F.col("count") / F.sum("count").over(every)).alias("company_share"),
                      (F.col("total_funding") / F.sum("total_funding").over(every))
                      .alias("funds_share"))


FUNDING_DURATION_MIX_SQL = f"""
WITH {_CLEAN_CTE},
g AS (SELECT *, CASE WHEN funding_rounds = 1 THEN 'Единичное финансирование'
                     WHEN funding_rounds > 1 AND date_diff('day', first_funding_at, last_funding_at) <= 365
                       THEN 'Срок финансирования до года'
                     WHEN funding_rounds > 1 AND date_diff('day', first_funding_at, last_funding_at) > 365
                       THEN 'Срок финансирования более года' END AS funding_group FROM clean),
a AS (SELECT funding_group, count(*)::BIGINT AS count, sum(funding_total_usd) AS total_funding
      FROM g WHERE funding_group IS NOT NULL GROUP BY 1)
SELECT funding_group, count, total_funding, count / sum(count) OVER () AS company_share,
       total_funding / sum(total_funding) OVER () AS funds_share FROM a
"""


def market_tiers(clean_df: DataFrame) -> DataFrame:
    """Per stripped market: companies, tier and the folded market name."""
    counts = clean_df.groupBy(strip("market").alias("market")).agg(
        F.count(F.lit(1)).alias("companies"))
    tier = (F.when(F.col("companies") > MASS_ABOVE, F.lit("mass"))
            .when(F.col("companies") > NICHE_UP_TO, F.lit("mid")).otherwise(F.lit("niche")))
    return counts.select("market", "companies", tier.alias("tier"),
                         F.when(tier == "mass", F.col("market")).otherwise(tier)
                         .alias("folded_market"))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_tiers(startups_clean(spark, data_dir))


MARKET_SEGMENTS_SQL = f"""
WITH {_CLEAN_CTE},
m AS (SELECT regexp_replace(market, '^\\s+|\\s+$', '', 'g') AS market, count(*)::BIGINT AS companies
      FROM clean GROUP BY 1)
SELECT market, companies,
       CASE WHEN companies > 120 THEN 'mass' WHEN companies > 35 THEN 'mid' ELSE 'niche' END AS tier,
       CASE WHEN companies > 120 THEN market WHEN companies > 35 THEN 'mid' ELSE 'niche' END AS folded_market
FROM m
"""


def with_folded_market(clean_df: DataFrame) -> DataFrame:
    """Clean rows with their tier and folded market (tiers joined as a small table)."""
    tiers = market_tiers(clean_df).select("market", "tier", "folded_market")
    keyed = clean_df.withColumn("__market", strip("market"))
    return keyed.join(tiers.withColumnRenamed("market", "__market"), "__market", "left").drop("__market")


def flagged(clean_df: DataFrame) -> DataFrame:
    """Clean rows with folded market and the IQR outlier flag of their folded market.

    ``clean_df`` is read several times (tiers, quartiles, flags).
    """
    return iqr_outlier_flags(with_folded_market(clean_df), "funding_total_usd",
                             ["folded_market"])


def stored_flags(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Flagged clean rows with only amount, market and ``columns``, stored for repeated reads."""
    clean_df = startups_clean(spark, data_dir).select("market", "funding_total_usd", *columns)
    return materialize(flagged(materialize(clean_df)))


def outlier_segments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` folded markets with the highest share of funding outliers."""
    f = stored_flags(spark, data_dir)
    per = f.groupBy(F.col("folded_market").alias("market")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("is_outlier").alias("outliers"))
    per = per.withColumn("share_outliers", F.col("outliers") / F.col("total"))
    return top_k(per, k, [F.desc("share_outliers"), F.asc("market")], rank_col=None).select(
        "market", "total", "outliers", "share_outliers")


_FLAGGED_CTE = f"""{_CLEAN_CTE},
tiers AS (SELECT market,
                 CASE WHEN companies > 120 THEN 'mass' WHEN companies > 35 THEN 'mid' ELSE 'niche' END AS tier,
                 CASE WHEN companies > 120 THEN market WHEN companies > 35 THEN 'mid' ELSE 'niche' END
                   AS folded_market
          FROM (SELECT regexp_replace(market, '^\\s+|\\s+$', '', 'g') AS market, count(*) AS companies
                FROM clean GROUP BY 1)),
cf AS (SELECT c.*, t.folded_market, t.tier FROM clean c
       JOIN tiers t ON regexp_replace(c.market, '^\\s+|\\s+$', '', 'g') = t.market),
q AS (SELECT folded_market, count(*) AS n, quantile_cont(funding_total_usd, 0.25) AS q1,
             quantile_cont(funding_total_usd, 0.75) AS q3 FROM cf GROUP BY 1),
flagged AS (SELECT cf.*, coalesce(q.n > 1 AND (funding_total_usd < q1 - 1.5 * (q3 - q1)
                                   OR funding_total_usd > q3 + 1.5 * (q3 - q1)), false) AS is_outlier
            FROM cf JOIN q USING (folded_market))"""

OUTLIER_SEGMENTS_SQL = f"""
WITH {_FLAGGED_CTE},
p AS (SELECT folded_market AS market, count(*)::BIGINT AS total,
             count(*) FILTER (WHERE is_outlier)::BIGINT AS outliers FROM flagged GROUP BY 1)
SELECT market, total, outliers, outliers / total AS share_outliers FROM p
ORDER BY share_outliers DESC, market LIMIT 10
"""


def funding_coverage(spark: SparkSession, data_dir: str, first_year: int = 2005,
                     last_year: int = 2014) -> DataFrame:
    """Companies per year and month of last funding; every month of each present year."""
    df = startups_clean(spark, data_dir).select(
        F.year("last_funding_at").alias("year"), F.month("last_funding_at").alias("month")
    ).where(F.col("year").between(first_year, last_year))
    counts = materialize(df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("companies")))
    years = counts.select("year").distinct()
    grid = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    out = grid.join(counts, ["year", "month"], "left")
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"),
                      F.coalesce("companies", F.lit(0)).cast("long").alias("companies"))


FUNDING_COVERAGE_SQL = f"""
WITH {_CLEAN_CTE},
c AS (SELECT year(last_funding_at) AS year, month(last_funding_at) AS month, count(*) AS n FROM clean
      WHERE year(last_funding_at) BETWEEN 2005 AND 2014 GROUP BY 1, 2),
g AS (SELECT y.year, m.month FROM (SELECT DISTINCT year FROM c) y, range(1, 13) m(month))
SELECT g.year::INTEGER AS year, g.month::INTEGER AS month, coalesce(c.n, 0)::BIGINT AS companies
FROM g LEFT JOIN c USING (year, month)
"""


def active_years(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(filtered rows, final rows, per-year table) of the active-years rule."""
    filtered = flagged_df.where(~F.col("is_outlier")).withColumn(
        "mid_year", F.year("mid_funding_at"))
    per_year = filtered.where(F.col("mid_year").isNotNull()).groupBy("mid_year").agg(
        F.count(F.lit(1)).alias("filtered_companies"))
    per_year = per_year.withColumn("active", F.col("filtered_companies") >= MIN_YEAR_COMPANIES)
    final = filtered.join(per_year.where("active").select("mid_year"), "mid_year", "left_semi")
    return filtered, final, per_year


def _final_rows(spark: SparkSession, data_dir: str, *columns: str):
    return active_years(stored_flags(spark, data_dir, "mid_funding_at", *columns))


def funding_active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mid-funding year of non-outliers: companies, active flag and companies kept."""
    _, _, per_year = _final_rows(spark, data_dir)
    return per_year.select(
        F.col("mid_year").cast("int"), "filtered_companies", "active",
        F.when(F.col("active"), F.col("filtered_companies")).otherwise(F.lit(0)).cast("long")
        .alias("final_companies"))


_FINAL_CTE = f"""{_FLAGGED_CTE},
filtered AS (SELECT *, year(mid_funding_at) AS mid_year FROM flagged WHERE NOT is_outlier),
py AS (SELECT mid_year, count(*) AS n FROM filtered WHERE mid_year IS NOT NULL GROUP BY 1),
final AS (SELECT f.* FROM filtered f JOIN py USING (mid_year) WHERE py.n >= 50)"""

FUNDING_ACTIVE_YEARS_SQL = f"""
WITH {_FINAL_CTE}
SELECT mid_year::INTEGER AS mid_year, n::BIGINT AS filtered_companies, n >= 50 AS active,
       (CASE WHEN n >= 50 THEN n ELSE 0 END)::BIGINT AS final_companies FROM py
"""


def funding_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per funding type: amount and companies over final rows, and total returns.

    A NULL amount counts as the type not being used.
    """
    _, final, _ = _final_rows(spark, data_dir, *FUNDING_TYPES)
    volume = final.agg(*[F.sum(t).alias(f"a_{t}") for t in FUNDING_TYPES],
                       *[F.count_if(F.col(t).isNotNull() & (F.col(t) != 0)).alias(f"c_{t}")
                         for t in FUNDING_TYPES])
    returns = read_table(spark, data_dir, "funding_returns").agg(
        *[F.sum(t).alias(f"r_{t}") for t in FUNDING_TYPES])
    both = attach_one_row(volume, returns)
    entries = [F.struct(F.lit(t).alias("funding_type"), F.col(f"a_{t}").alias("amount"),
                        F.col(f"c_{t}").alias("companies"), F.col(f"r_{t}").alias("returns_total"))
               for t in FUNDING_TYPES]
    return both.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


FUNDING_TYPE_SUMMARY_SQL = f"""
WITH {_FINAL_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS funding_type, (SELECT sum({t}) FROM final) AS amount, "
    f"(SELECT count(*) FROM final WHERE {t} IS NOT NULL AND {t} <> 0)::BIGINT AS companies, "
    f"(SELECT sum({t}) FROM funding_returns) AS returns_total" for t in FUNDING_TYPES)


def funding_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mid-funding year of final rows: companies, median round size, total funding.

    ``rounds_sum`` counts companies with a round count (it is a company
    count, kept under its established name); ``avg_round_med`` is the exact
    median of amount per round.
    """
    _, final, _ = _final_rows(spark, data_dir, "funding_rounds")
    df = final.withColumn("year", F.year("mid_funding_at")).withColumn(
        "__per_round", F.try_divide(F.col("funding_total_usd"), F.col("funding_rounds")))
    agg = df.groupBy("year").agg(
        F.count("funding_rounds").alias("rounds_sum"),
        F.count("funding_rounds").alias("company_count"),
        F.sum("funding_total_usd").alias("total_funding"))
    med = exact_quantiles(df, "__per_round", {"avg_round_med": 0.5}, by=["year"]).drop("n")
    out = agg.join(med, "year", "left")
    return out.select(F.col("year").cast("int"), "rounds_sum", "company_count", "avg_round_med",
                      "total_funding").orderBy("year")


FUNDING_YEARLY_SQL = f"""
WITH {_FINAL_CTE}
SELECT year(mid_funding_at)::INTEGER AS year, count(funding_rounds)::BIGINT AS rounds_sum,
       count(funding_rounds)::BIGINT AS company_count,
       quantile_cont(funding_total_usd / nullif(funding_rounds, 0), 0.5) AS avg_round_med,
       sum(funding_total_usd) AS total_funding
FROM final GROUP BY 1 ORDER BY 1
"""


def _growth(final: DataFrame, year_a: int, year_b: int) -> DataFrame:
    mass = final.where(F.col("tier") == "mass")
    y = F.year("mid_funding_at")
    per = mass.groupBy(F.col("folded_market").alias("market")).agg(
        F.coalesce(F.sum(F.when(y == year_a, F.col("funding_total_usd"))), F.lit(0.0)).alias("fa"),
        F.coalesce(F.sum(F.when(y == year_b, F.col("funding_total_usd"))), F.lit(0.0)).alias("fb"))
    return per.where((F.col("fb") > F.col("fa")) & (F.col("fa") > 0))


def growing_segments(spark: SparkSession, data_dir: str, year_a: int = 2013,
                     year_b: int = 2014) -> DataFrame:
    """Mass markets whose funding grew from ``year_a`` to ``year_b`` from a positive base."""
    _, final, _ = _final_rows(spark, data_dir)
    g = _growth(final, year_a, year_b)
    return g.select("market", F.col("fa").alias("f2013"), F.col("fb").alias("f2014"),
                    ((F.col("fb") - F.col("fa")) / F.col("fa")).alias("growth"))


_GROWTH_CTE = f"""{_FINAL_CTE},
gm AS (SELECT folded_market AS market,
              coalesce(sum(funding_total_usd) FILTER (WHERE year(mid_funding_at) = 2013), 0) AS f2013,
              coalesce(sum(funding_total_usd) FILTER (WHERE year(mid_funding_at) = 2014), 0) AS f2014
       FROM final WHERE tier = 'mass' GROUP BY 1)"""

GROWING_SEGMENTS_SQL = f"""
WITH {_GROWTH_CTE}
SELECT market, f2013, f2014, (f2014 - f2013) / f2013 AS growth FROM gm WHERE f2014 > f2013 AND f2013 > 0
"""


def growing_segments_yearly(spark: SparkSession, data_dir: str, year_a: int = 2013,
                            year_b: int = 2014) -> DataFrame:
    """Yearly funding of each growing mass market, 0 in years without rows.

    The year list is the small set of years of final mass-market rows; it is
    gathered as one array in a scalar subquery and exploded per market.
    """
    _, final, _ = _final_rows(spark, data_dir)
    markets = _growth(final, year_a, year_b).select("market")
    mass = final.where(F.col("tier") == "mass").withColumn("year", F.year("mid_funding_at"))
    years = mass.select(F.sort_array(F.collect_set("year"))).scalar()
    grid = markets.select("market", F.explode(years).alias("year"))
    mass = mass.select("year", F.col("folded_market").alias("market"), "funding_total_usd")
    sums = mass.join(markets, "market", "left_semi").groupBy("year", "market").agg(
        F.sum("funding_total_usd").alias("funding"))
    out = grid.join(sums, ["year", "market"], "left")
    return out.select(F.col("year").cast("int"), "market",
                      F.coalesce("funding", F.lit(0.0)).alias("funding"))


GROWING_SEGMENTS_YEARLY_SQL = f"""
WITH {_GROWTH_CTE},
g AS (SELECT market FROM gm WHERE f2014 > f2013 AND f2013 > 0),
yrs AS (SELECT DISTINCT year(mid_funding_at) AS year FROM final WHERE tier = 'mass'),
s AS (SELECT year(mid_funding_at) AS year, folded_market AS market, sum(funding_total_usd) AS f
      FROM final WHERE tier = 'mass' GROUP BY 1, 2)
SELECT yrs.year::INTEGER AS year, g.market, coalesce(s.f, 0.0) AS funding
FROM g, yrs LEFT JOIN s ON s.year = yrs.year AND s.market = g.market
"""


def normalized_returns(spark: SparkSession, data_dir: str, epsilon: float = RETURNS_EPSILON,
                       upper: float = 10.0, returns_unit: float = 1.0) -> DataFrame:
    """Returns over funding per year and type, clipped to [0, upper], min-max scaled.

    Funding is summed over non-outlier rows by mid-funding year. Returns are
    stored in millions and funding in dollars; years without any amount of a
    type have funding 0. Returns are multiplied by
    ``returns_unit`` (1 keeps the stored units, 1e6 gives dollars). Scaling is
    per type over its years; a constant type gives NULL.
    """
    filtered, _, _ = _final_rows(spark, data_dir, *FUNDING_TYPES)
    funding = filtered.where(F.col("mid_year").isNotNull()).groupBy(
        F.col("mid_year").cast("int").alias("year")).agg(*[F.coalesce(F.sum(t), F.lit(0.0)).alias(t) for t in FUNDING_TYPES])
    f_long = funding.unpivot(["year"], FUNDING_TYPES, "funding_type", "funding")
    r_long = read_table(spark, data_dir, "funding_returns").unpivot(
        ["year"], FUNDING_TYPES, "funding_type", "returns").withColumn(
        "returns", F.col("returns") * returns_unit)
    joined = f_long.join(r_long, ["year", "funding_type"], "inner")
    ratio = clip(F.col("returns") / (F.col("funding") + epsilon), 0.0, upper)
    joined = joined.withColumn("ratio", ratio)
    per_type = Window.partitionBy("funding_type")
    lo, hi = F.min("ratio").over(per_type), F.max("ratio").over(per_type)
    return joined.select("year", "funding_type", "ratio",
                         F.when(hi > lo, (F.col("ratio") - lo) / (hi - lo)).alias("value"))


NORMALIZED_RETURNS_SQL = f"""
WITH {_FINAL_CTE},
fy AS (SELECT mid_year::INTEGER AS year, {', '.join(f'coalesce(sum({t}), 0) AS {t}' for t in FUNDING_TYPES)}
       FROM filtered WHERE mid_year IS NOT NULL GROUP BY 1),
fl AS (UNPIVOT fy ON {', '.join(FUNDING_TYPES)} INTO NAME funding_type VALUE funding),
rl AS (UNPIVOT funding_returns ON {', '.join(FUNDING_TYPES)} INTO NAME funding_type VALUE returns),
j AS (SELECT fl.year, fl.funding_type,
             CASE WHEN r < 0 THEN 0.0 WHEN r > 10 THEN 10.0 ELSE r END AS ratio
      FROM (SELECT fl.*, rl.returns / (fl.funding + 1e-6) AS r FROM fl JOIN rl USING (year, funding_type)) fl)
SELECT year, funding_type, ratio,
       CASE WHEN max(ratio) OVER w > min(ratio) OVER w
            THEN (ratio - min(ratio) OVER w) / (max(ratio) OVER w - min(ratio) OVER w) END AS value
FROM j WINDOW w AS (PARTITION BY funding_type)
"""


def startups_nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of missing-value masks of the raw columns after coercion."""
    raw = read_table(spark, data_dir, "startup_investments")
    return nullity_correlation(coerce_raw(raw))


def market_size_histogram(spark: SparkSession, data_dir: str, bins: int = 300) -> DataFrame:
    """Markets per equal-width bin of company count, every bin listed."""
    sizes = market_segments(spark, data_dir)
    return equal_width_histogram(sizes, "companies", bins).withColumnRenamed("count", "markets")


MARKET_SIZE_HISTOGRAM_SQL = f"""
WITH s AS ({MARKET_SEGMENTS_SQL}),
b AS (SELECT min(companies)::DOUBLE AS lo, max(companies)::DOUBLE AS hi, (max(companies) - min(companies)) / 300.0 AS w FROM s),
c AS (SELECT CASE WHEN w > 0 THEN least(floor((companies - lo) / w), 299) ELSE 0 END::INTEGER AS bin, count(*) AS n
      FROM s, b GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * w AS bin_start,
       CASE WHEN w > 0 THEN lo + (g.bin + 1) * w ELSE hi END AS bin_end, coalesce(c.n, 0)::BIGINT AS markets
FROM b, (SELECT range AS bin FROM range(0, 300)) g LEFT JOIN c ON c.bin = g.bin
WHERE w > 0 OR g.bin = 0
"""


def normalized_returns_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """``normalized_returns`` with returns converted from millions to dollars.

    Both sides are then in dollars, so the ratio reads as a return multiple
    (before clipping and scaling).
    """
    return normalized_returns(spark, data_dir, returns_unit=1e6)


NORMALIZED_RETURNS_DOLLARS_SQL = NORMALIZED_RETURNS_SQL.replace(
    "rl.returns / (fl.funding + 1e-6)", "rl.returns * 1e6 / (fl.funding + 1e-6)")


def funding_outlier_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and IQR funding outliers (by folded market) per country, with the share.

    Shows whether unusually large or small funding clusters geographically.
    """
    f = stored_flags(spark, data_dir, "country_code")
    per = f.groupBy("country_code").agg(F.count(F.lit(1)).alias("companies"),
                                        F.count_if("is_outlier").alias("outliers"))
    return per.withColumn("share_outliers", F.col("outliers") / F.col("companies"))


FUNDING_OUTLIER_SHARE_BY_COUNTRY_SQL = f"""
WITH {_FLAGGED_CTE}
SELECT country_code, count(*)::BIGINT AS companies, count(*) FILTER (WHERE is_outlier)::BIGINT AS outliers,
       count(*) FILTER (WHERE is_outlier) / count(*) AS share_outliers
FROM flagged GROUP BY 1
"""


def funding_size_histogram(spark: SparkSession, data_dir: str, bins: int = 300) -> DataFrame:
    """Companies by total funding in equal-width bins, empty bins included."""
    clean = startups_clean(spark, data_dir).select("funding_total_usd")
    return equal_width_histogram(materialize(clean), "funding_total_usd", bins).withColumnRenamed("count", "companies")


def funding_typical_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: quartiles of total funding, the usual values and how many companies lie beyond.

    Usual values lie within 1.5 interquartile ranges of the quartiles.
    """
    clean = materialize(startups_clean(spark, data_dir).select("funding_total_usd"))
    box = box_stats(clean, "funding_total_usd", [])
    x = F.col("funding_total_usd")
    return attach_one_row(clean, box).groupBy(
        F.col("n").alias("companies"), "min", "q1", "median", "q3", "max",
        F.col("whisker_low").alias("typical_low"), F.col("whisker_high").alias("typical_high")).agg(
        F.count_if(x < F.col("whisker_low")).alias("below"), F.count_if(x > F.col("whisker_high")).alias("above"))


def category_combinations(spark: SparkSession, data_dir: str, year_a: int = 2013, year_b: int = 2014) -> DataFrame:
    """Companies, funding and its growth for every two categories that a company combines.

    A company's list is split at ``|``, stripped and freed of repeats first, so
    a company counts once in each pair, whatever the order of its list.
    """
    rows = startups_clean(spark, data_dir).select("category_list", "funding_total_usd", F.year("mid_funding_at").alias("year"))
    parts = F.transform(F.split("category_list", r"\|"), strip)
    rows = rows.withColumn("all", F.array_sort(F.array_distinct(F.filter(parts, lambda c: c != ""))))
    pairs = rows.select("funding_total_usd", "year", "all", F.posexplode("all").alias("i", "category_a"))
    pairs = pairs.select("funding_total_usd", "year", "category_a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("category_b"))
    money = F.col("funding_total_usd")
    per = pairs.groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("companies"), F.sum(money).alias("total_funding"),
        F.coalesce(F.sum(F.when(F.col("year") == year_a, money)), F.lit(0.0)).alias(f"f{year_a}"),
        F.coalesce(F.sum(F.when(F.col("year") == year_b, money)), F.lit(0.0)).alias(f"f{year_b}"))
    before, after = F.col(f"f{year_a}"), F.col(f"f{year_b}")
    return per.withColumn("growth", F.when(before > 0, (after - before) / before))


CATEGORY_COMBINATIONS_SQL = f"""
WITH {_CLEAN_CTE},
c AS (SELECT row_number() OVER () AS row, funding_total_usd AS f, year(mid_funding_at) AS y, string_split(category_list, '|') AS parts FROM clean),
e AS (SELECT DISTINCT row, f, y, trim(part) AS cat FROM (SELECT row, f, y, unnest(parts) AS part FROM c) WHERE trim(part) <> '')
SELECT a.cat AS category_a, b.cat AS category_b, count(*)::BIGINT AS companies, sum(a.f) AS total_funding,
       coalesce(sum(a.f) FILTER (WHERE a.y = 2013), 0) AS f2013, coalesce(sum(a.f) FILTER (WHERE a.y = 2014), 0) AS f2014,
       CASE WHEN coalesce(sum(a.f) FILTER (WHERE a.y = 2013), 0) > 0
            THEN (coalesce(sum(a.f) FILTER (WHERE a.y = 2014), 0) - sum(a.f) FILTER (WHERE a.y = 2013)) / sum(a.f) FILTER (WHERE a.y = 2013) END AS growth
FROM e a JOIN e b ON a.row = b.row AND a.cat < b.cat GROUP BY 1, 2
"""
