"""Which items of the game shop belong together, and what to offer each buyer next.

Input: ``game_purchases``. Purchases with a zero or NULL amount are left out. A
player has bought an item or not, so repeats and redeliveries change nothing.

Purchases collapse to distinct (player, item) rows first. Pairs of items are
formed from slices of a player's items, so a player who owns the whole
catalogue is spread over many tasks, and pairs are counted where they arise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.numbers import fraction_digits
from tablewise.operators.joins import lookup_join, materialize
from tablewise.sources.tables import read_table

ITEMS_PER_SLICE = 100


def bought_items(purchases: DataFrame) -> DataFrame:
    """Distinct (``id``, ``item_code``) of purchases with an amount."""
    return purchases.where(F.col("amount") != 0).select("id", "item_code").distinct()


def shared_buyers(bought: DataFrame, slice_items: int = ITEMS_PER_SLICE) -> DataFrame:
    """Players who own both of two items, for every pair ``a`` < ``b`` with any."""
    owned = bought.groupBy("id").agg(F.sort_array(F.collect_set("item_code")).alias("items"))
    last = F.floor((F.size("items") - 1) / slice_items).cast("int")
    part = lambda i: F.slice("items", F.col(i) * slice_items + 1, F.lit(slice_items))
    slices = owned.where(F.size("items") > 1).select("id", "items", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    slices = slices.select("id", "items", "i", F.explode(F.sequence("i", "last")).alias("j"))
    slices = slices.select("id", "i", "j", part("i").alias("left"), part("j").alias("right")).repartition("id", "i", "j")
    pairs = slices.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b"))
    return pairs.where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def companions(bought: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items most closely tied to each item by shared buyers.

    The score is shared² / (buyers of the one × buyers of the other); scores
    are compared as exact fractions and ties go to the smaller item code.
    """
    buyers = bought.groupBy("item_code").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = shared_buyers(bought)
    ways = F.array(F.struct(F.col("a").alias("item_code"), F.col("b").alias("companion")),
                   F.struct(F.col("b").alias("item_code"), F.col("a").alias("companion")))
    both = pairs.select("shared", F.explode(ways).alias("w")).select("w.*", "shared")
    rated = both.join(buyers, "item_code").join(
        buyers.select(F.col("item_code").alias("companion"), F.col("buyers").alias("companion_buyers")), "companion")
    rated = rated.withColumn("closeness", fraction_digits(F.col("shared") * F.col("shared"), F.col("buyers") * F.col("companion_buyers")))
    order = Window.partitionBy("item_code").orderBy(F.desc("closeness"), "companion")
    top = rated.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= k)
    score = F.col("shared").cast("double") * F.col("shared") / (F.col("buyers").cast("double") * F.col("companion_buyers"))
    return top.select("item_code", "rank_no", "companion", "shared", "buyers", "companion_buyers", score.alias("score"), "closeness")


def item_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item the five items most closely tied to it by shared buyers."""
    bought = materialize(bought_items(read_table(spark, data_dir, "game_purchases")))
    return companions(bought).drop("closeness")


ITEM_COMPANIONS_SQL = """
WITH p AS (SELECT DISTINCT id, item_code FROM game_purchases WHERE amount <> 0),
n AS (SELECT item_code, count(*) AS buyers FROM p GROUP BY 1),
s AS (SELECT a.item_code, b.item_code AS companion, count(*) AS shared FROM p a JOIN p b USING (id)
      WHERE a.item_code <> b.item_code GROUP BY 1, 2),
r AS (SELECT s.*, x.buyers, y.buyers AS companion_buyers,
             row_number() OVER (PARTITION BY s.item_code ORDER BY
                                (shared * shared)::HUGEINT * 1000000000000000000 // (x.buyers * y.buyers) DESC, companion) AS rank_no
      FROM s JOIN n x ON s.item_code = x.item_code JOIN n y ON s.companion = y.item_code)
SELECT item_code, rank_no::INTEGER AS rank_no, companion, shared::BIGINT AS shared, buyers::BIGINT AS buyers,
       companion_buyers::BIGINT AS companion_buyers, shared * shared / (buyers * companion_buyers) AS score
FROM r WHERE rank_no <= 5
"""


def offers(bought: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` items for each player: companions of items owned that the player doesn't own.

    An item that several owned items lead to takes the highest of their
    scores, and of equal ones the smallest item code as its reason. Owned and
    offered items meet in one aggregation, which drops what is owned.
    """
    tied = companions(bought).groupBy("item_code").agg(F.collect_list(F.struct("companion", "closeness", "score")).alias("tied"))
    led = lookup_join(bought, materialize(tied), "item_code").select("id", F.col("item_code").alias("because_of"), F.explode("tied").alias("c"))
    # Highest score first, then the smallest reason: the greatest value of (score, -reason).
    reason = F.struct(F.col("c.closeness").alias("closeness"), (-F.col("because_of").cast("long")).alias("against"), F.col("c.score").alias("score"))
    rows = led.select("id", F.col("c.companion").alias("item_code"), reason.alias("why"), F.lit(0).alias("owned"))
    rows = rows.unionByName(bought.select("id", "item_code", F.lit(1).alias("owned")), allowMissingColumns=True)
    open_items = rows.groupBy("id", "item_code").agg(F.max("why").alias("why"), F.max("owned").alias("owned")).where("owned = 0")
    order = Window.partitionBy("id").orderBy(F.desc("why.closeness"), "item_code")
    return open_items.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= k).select(
        "id", "rank_no", "item_code", (-F.col("why.against")).cast("int").alias("because_of"), F.col("why.score").alias("score"))


def player_item_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items to offer each buyer next, with the owned item that suggests each."""
    return offers(materialize(bought_items(read_table(spark, data_dir, "game_purchases"))))


PLAYER_ITEM_OFFERS_SQL = f"""
WITH p AS (SELECT DISTINCT id, item_code FROM game_purchases WHERE amount <> 0),
c AS (SELECT *, (shared * shared)::HUGEINT * 1000000000000000000 // (buyers * companion_buyers) AS exact FROM ({ITEM_COMPANIONS_SQL})),
o AS (SELECT p.id, c.companion AS item_code, c.item_code AS because_of, c.score, c.exact,
             row_number() OVER (PARTITION BY p.id, c.companion ORDER BY exact DESC, c.item_code) AS choice
      FROM p JOIN c ON p.item_code = c.item_code WHERE (p.id, c.companion) NOT IN (SELECT (id, item_code) FROM p)),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY exact DESC, item_code) AS rank_no FROM o WHERE choice = 1)
SELECT id, rank_no::INTEGER AS rank_no, item_code, because_of, score FROM r WHERE rank_no <= 5
"""
