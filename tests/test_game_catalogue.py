"""Video-game catalogue analyses against DuckDB; CSV reader round trip."""

from __future__ import annotations

import csv
import os

import pytest

from tablewise.plans import game_catalogue as gc
from tablewise.sources.csv import GAMES_CSV_HEADERS, read_games_csv
from tests.oracle import assert_same

CASES = [
    (gc.games_clean, gc.GAMES_CLEAN_SQL, False),
    (gc.games_missing_profile, gc.GAMES_MISSING_PROFILE_SQL, False),
    (gc.games_duplicate_audit, gc.GAMES_DUPLICATE_AUDIT_SQL, False),
    (gc.games_row_loss_audit, gc.GAMES_ROW_LOSS_AUDIT_SQL, False),
    (gc.games_score_bands, gc.GAMES_SCORE_BANDS_SQL, False),
    (gc.games_top_platforms, gc.GAMES_TOP_PLATFORMS_SQL, True),
    (gc.games_sales_impute, gc.GAMES_SALES_IMPUTE_SQL, False),
    (gc.games_regional_sales_by_year, gc.GAMES_REGIONAL_SALES_BY_YEAR_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql, ordered):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), sql, d, ordered=ordered, rel=1e-9, abs_=1e-9)


def test_impute_keeps_known_values(spark, sf_small):
    from pyspark.sql import functions as F
    from tablewise.sources.tables import read_table
    raw = gc.drop_incomplete(gc.coerce(read_table(spark, sf_small, "games_raw"))).withColumn(
        "row_id", F.monotonically_increasing_id()).cache()
    filled = gc.impute_group_mean(raw, ["eu_sales", "jp_sales"], ["platform", "genre"])
    assert filled.count() == raw.count()
    both = raw.alias("r").join(filled.alias("f"), "row_id")
    changed = both.where(F.col("r.eu_sales").isNotNull()
                         & (F.col("r.eu_sales") != F.col("f.eu_sales"))).count()
    assert changed == 0
    still_null = both.where(F.col("f.eu_sales").isNull()).select("r.platform", "r.genre").distinct()
    groups_with_values = raw.where("eu_sales IS NOT NULL").select("platform", "genre").distinct()
    assert still_null.join(groups_with_values, ["platform", "genre"]).count() == 0


def test_clean_is_idempotent_on_duplicates(spark, sf_small):
    clean = gc.games_clean(spark, sf_small)
    assert clean.count() == clean.distinct().count()


def test_step_audit_is_monotone(spark, sf_tiny):
    from tablewise.sources.tables import read_table
    rows = gc.row_loss_by_step(read_table(spark, sf_tiny, "games_raw")).orderBy("step_no").collect()
    assert [r["step"] for r in rows][0] == "raw"
    assert all(a["rows"] >= b["rows"] for a, b in zip(rows, rows[1:]))
    assert rows[-1]["rows"] == gc.games_clean(spark, sf_tiny).count()


def test_games_csv_reader(spark, scratch):
    path = os.path.join(scratch, "games.csv")
    # made-up catalogue rows for the test: quotes, commas, NA tokens and text numbers
    rows = [
        ["Quest, \"Deluxe\"", "PX2", "2008.0", "Action", "1.5", "unknown", "0.2", "0.1", "", "tbd", "E"],
        ["Plain", "WS", "", "action", "0", "0.3", "N/A", "0", "85", "8.5", "NA"],
        ["", "ZBX", "1999", "", "2", "", "", "1", "30", "", ""],
    ]
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(GAMES_CSV_HEADERS)
        w.writerows(rows)
    got = read_games_csv(spark, path).collect()
    assert [f.name for f in read_games_csv(spark, path).schema.fields] == gc.COLUMNS
    assert got[0]["name"] == 'Quest, "Deluxe"'
    assert got[0]["year_of_release"] == 2008.0 and got[0]["eu_sales"] == "unknown"
    assert got[0]["critic_score"] is None and got[0]["user_score"] == "tbd"
    assert got[1]["year_of_release"] is None and got[1]["jp_sales"] is None
    assert got[1]["rating"] is None
    assert got[2]["name"] is None and got[2]["genre"] is None


def test_publish_clean_from_csv(spark, sf_tiny, scratch):
    from tablewise.sources.tables import read_table
    raw = read_table(spark, sf_tiny, "games_raw")
    csv_dir = os.path.join(scratch, "csv")
    (raw.toDF(*GAMES_CSV_HEADERS).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(csv_dir))
    out = gc.publish_clean_games_csv(spark, csv_dir, os.path.join(scratch, "out"))
    gc.publish_clean_games_csv(spark, csv_dir, os.path.join(scratch, "out"))
    clean = spark.read.parquet(out["games_clean"])
    assert clean.count() == gc.games_clean(spark, sf_tiny).count()
    audit = spark.read.parquet(out["games_clean_audit"]).orderBy("step_no").collect()
    assert audit[0]["rows"] == raw.count() and audit[-1]["rows"] == clean.count()
