"""Items bought together, and offers that follow, on small shops worked out by hand and on tables."""

from __future__ import annotations

import random
from fractions import Fraction

from tablewise.functions.numbers import fraction_digits
from tablewise.plans import item_offers
from tests.oracle import assert_same


def _purchases(spark, rows):
    return spark.createDataFrame(rows, "id string, item_code int, amount double")


def test_companions_by_hand(spark):
    # Item 1: players a b c d; item 2: a b; item 3: a c; item 4: e alone; item 5: only bought for nothing.
    bought = [("a", 1), ("b", 1), ("c", 1), ("d", 1), ("a", 2), ("b", 2), ("a", 3), ("c", 3), ("e", 4)]
    rows = [(p, i, 2.0) for p, i in bought] * 2 + [("a", 5, 0.0), ("b", 5, None)]
    pairs = item_offers.bought_items(_purchases(spark, rows))
    got = {(r.item_code, r.rank_no): (r.companion, r.shared, r.buyers, r.companion_buyers, r.score) for r in item_offers.companions(pairs).collect()}
    assert got == {(1, 1): (2, 2, 4, 2, 0.5), (1, 2): (3, 2, 4, 2, 0.5), (2, 1): (1, 2, 2, 4, 0.5), (2, 2): (3, 1, 2, 2, 0.25),
                   (3, 1): (1, 2, 2, 4, 0.5), (3, 2): (2, 1, 2, 2, 0.25)}
    offered = {(r.id, r.rank_no): (r.item_code, r.because_of, r.score) for r in item_offers.offers(pairs).collect()}
    assert offered == {("b", 1): (3, 1, 0.5), ("c", 1): (2, 1, 0.5), ("d", 1): (2, 1, 0.5), ("d", 2): (3, 1, 0.5)}


def test_player_with_the_whole_catalogue_is_cut_into_slices(spark):
    rows = [("all", i, 1.0) for i in range(57)] + [("few", i, 1.0) for i in (3, 56)]
    pairs = item_offers.bought_items(_purchases(spark, rows))
    got = {(r.a, r.b): r.shared for r in item_offers.shared_buyers(pairs, slice_items=10).collect()}
    assert got == {(a, b): 1 + ((a, b) == (3, 56)) for a in range(57) for b in range(a + 1, 57)}


def test_fractions_are_ordered_exactly(spark):
    rng = random.Random(1)
    most = 2 ** 62
    rows = [(a, b) for a, b in ((rng.randrange(most), most - rng.randrange(9)) for _ in range(50))]
    rows += [(x, y) for a, b in ((1, 3), (most // 3, most), (most - 1, most), (0, 7), (5, 5)) for x, y in ((a, b), (min(a, 9) * 2, min(b, 18) * 2)) if x <= y]
    got = spark.createDataFrame(rows, "a long, b long").select("a", "b", fraction_digits("a", "b").alias("d")).collect()
    for x in got:
        for y in got:
            assert (x.d < y.d) == (Fraction(x.a, x.b) < Fraction(y.a, y.b))


def test_tables(spark, sf_tiny, data_root):
    for folder in (sf_tiny, f"{data_root}/odd"):
        assert_same(item_offers.item_companions(spark, folder), item_offers.ITEM_COMPANIONS_SQL, folder)
        assert_same(item_offers.player_item_offers(spark, folder), item_offers.PLAYER_ITEM_OFFERS_SQL, folder)
