"""Mix sources to target weights: equal blocks of words, apportioned by highest quotients.

Every source gets a share of the corpus by its weight, but no more than a
fixed number of repeats of what it has. The shares are dealt out as blocks of
equal size by the Sainte-Laguë rule (each next block goes to the source with
the highest share / (2 * blocks + 1)), first among sources, then among the
shards of each source, so that every shard has an integer quota. Within a
shard the documents lie in a seeded random order as one ring of words, and the
quota is a run of blocks from a seeded start, round and round.

Only per-source and per-shard totals meet in one task; documents are ordered
within shards of bounded size, so a source of any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.llm.words import count_words, split_words


def cyclic_weights(docs: DataFrame, source: str = "source",
                   weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code point order with NULL last, ``weights`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    i = (F.row_number().over(order) - 1) % len(weights)
    return docs.select(F.col(source).alias("source")).distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), i + 1).cast("double").alias("weight"))


def capped_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source, size, weight): shares of the total size by weight.

    A target stops at ``max_repeats`` times the source's size, and the excess
    is shared again by weight until no target is above. With sources ordered
    by the share at which each would stop, the stopped ones come first, so
    running sums find the common words per weight of the others directly. A
    source without a positive weight has the target 0.
    """
    weighs = F.coalesce(F.col("weight") > 0, F.lit(False))
    sources = sources.withColumns({
        "__cap": F.when(weighs, F.col("size") * float(max_repeats)).otherwise(0.0),
        "weight": F.when(weighs, F.col("weight")).otherwise(1e-12)})
    order = Window.orderBy(F.col("__cap") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("size").over(everyone) - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))
             ) / F.sum("weight").over(onwards)
    ranked = sources.withColumn("__level", level)
    free = F.col("__cap") / F.col("weight") > F.col("__level")
    common = F.max(F.when(free, F.col("__level"))).over(everyone)
    return ranked.withColumn(
        "target", F.when(free, common * F.col("weight")).otherwise(F.col("__cap"))
    ).drop("__cap", "__level")


def apportion(parties: DataFrame, votes: str, seats: str, by: list[str], key: list[str],
              name: str) -> DataFrame:
    """Add the integer column ``name``: Sainte-Laguë seats by ``votes`` within ``by``.

    ``seats`` is the number to deal out in the group. For all but about two
    seats a party the outcome is known from the party's share alone; only
    those in doubt become rows, which are ranked by quotient. Ties go to the
    smaller ``key``.
    """
    group = Window.partitionBy(*(by or [F.lit(1)]))
    total, n = F.sum(votes).over(group), F.count(F.lit(1)).over(group)
    share = F.when(total > 0, F.col(votes) / total).otherwise(0.0)
    sure = F.greatest(F.floor(share * (F.col(seats) - n / 2) + 0.5) - 1, F.lit(0)).cast("long")
    most = F.greatest((F.floor(share * (F.col(seats) + n / 2) + 0.5) + 1).cast("long"), F.lit(0))
    rows = parties.withColumns({"__sure": sure, "__most": F.when(share > 0, most).otherwise(0)})
    rows = rows.withColumn("__open", F.col(seats) - F.sum("__sure").over(group))
    doubt = rows.withColumn(
        "__seat", F.explode_outer(F.when(F.col("__most") > F.col("__sure"),
                                         F.sequence(F.col("__sure") + 1, F.col("__most")))))
    quotient = F.col(votes) / (2 * F.col("__seat") - 1)
    rank = F.row_number().over(group.orderBy(quotient.desc_nulls_last(), *key, "__seat"))
    won = (F.col("__seat").isNotNull() & (rank <= F.col("__open"))).cast("long")
    ranked = doubt.withColumn("__won", won)
    return ranked.groupBy(*parties.columns, "__sure").agg(F.sum("__won").alias("__more")).select(
        *parties.columns, (F.col("__sure") + F.col("__more")).alias(name))


def plan_mix(docs: DataFrame, weights: DataFrame, source: str = "source", text: str = "text",
             doc_id: str = "doc_id", max_repeats: int = 3, block_words: int = 64,
             shard_words: int = 1_000_000, seed: int = 7) -> DataFrame:
    """Say how many words of every document a mix by ``weights`` takes.

    ``weights`` has a row (source, weight) for each source; a source that is
    missing or has no positive weight gets nothing. Adds to ``docs``, each
    name with a leading ``mix_``:

    - ``size``: words in the text, 0 for NULL;
    - ``source_size``, ``target``: words that the source has and should give;
    - ``taken``: words taken, repeats counted, at most ``max_repeats`` * size;
    - ``from``, ``repeats``: the taken words run from word ``from`` (counted
      from 0) to the end and on from the start, ``repeats`` whole times first.

    A source's taken words differ from its target by less than a few blocks.
    The same rows give the same mix, however they are partitioned. Rows may
    repeat, ids and sources may be NULL; an empty table gives an empty result.
    Columns of ``docs`` with one of the added names are replaced.
    """
    sized = docs.withColumn("mix_size", count_words(F.col(text)))
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum("mix_size").alias("size"))
    weights = weights.select(F.col("source").alias("__s"), F.col("weight").cast("double").alias("weight"))
    weighed = totals.join(weights, F.col("source").eqNullSafe(F.col("__s")), "left").drop("__s")
    targets = capped_targets(weighed, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(1))) / block_words).cast("long")
    targets = apportion(targets.withColumn("blocks", blocks), "target", "blocks", [], ["source"], "__blocks")
    targets = targets.select(
        F.col("source").alias("__source"), F.col("size").alias("mix_source_size"),
        F.col("target").alias("mix_target"), "__blocks",
        F.greatest(F.ceil(F.col("size") / shard_words), F.lit(1)).alias("__shards"))

    placed = sized.join(targets, F.col(source).eqNullSafe(F.col("__source")))
    where = F.xxhash64(F.col(doc_id).cast("string"), F.lit(seed))
    placed = placed.withColumns({"__shard": F.pmod(where, F.col("__shards")), "__at": F.xxhash64(where, F.lit(seed))})
    shards = placed.groupBy("__source", "__shard", "__blocks").agg(F.sum("mix_size").alias("__ring"))
    shards = apportion(shards, "__ring", "__blocks", ["__source"], ["__shard"], "__quota").select(
        F.col("__source").alias("__s"), F.col("__shard").alias("__k"), "__ring", "__quota")
    placed = placed.join(shards, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__shard") == F.col("__k")))

    ring, size = F.col("__ring"), F.col("mix_size")
    order = Window.partitionBy("__source", "__shard").orderBy("__at", doc_id, "mix_size")
    start = F.sum("mix_size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - size
    words = F.least(F.col("__quota") * block_words, ring * max_repeats)
    n_blocks = F.greatest(F.ceil(ring / block_words), F.lit(1))
    first = F.pmod(F.xxhash64("__source", "__shard", F.lit(seed)), n_blocks) * block_words
    rounds = F.when(ring > 0, F.floor(words / ring)).otherwise(0).cast("long")
    # What is left after whole rounds is the run [first, first + rest) of the ring.
    run = placed.withColumns({"__start": start, "__first": first, "mix_repeats": rounds,
                              "__rest": words - rounds * ring})
    low = F.col("__first") - F.col("__start")
    high = low + F.col("__rest")
    head = _overlap(low - ring, high - ring, size)  # the run's part beyond the end of the ring
    tail = _overlap(low, high, size)
    begins = F.when(tail > 0, F.greatest(low, F.lit(0))).otherwise(0)
    added = ["__source", "__blocks", "__shards", "__shard", "__at", "__s", "__k", "__ring", "__quota",
             "__start", "__first", "__rest"]
    return run.withColumns({
        "mix_taken": (F.col("mix_repeats") * size + head + tail).cast("long"),
        "mix_from": begins.cast("long")}).drop(*added)


def _overlap(low: Column, high: Column, size: Column) -> Column:
    """How many of the places 0 to size - 1 lie in [low, high)."""
    return F.greatest(F.least(high, size) - F.greatest(low, F.lit(0)), F.lit(0))


def mix(docs: DataFrame, weights: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id",
        **options) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: repeated, cut and left out as planned.

    A document that is taken whole keeps its text as it is. Of a document at
    the edge of the run only the taken words stay, joined by single spaces.
    A document without words, NULL or empty, takes no part; repeated rows are
    documents of their own. Further columns may have any name. See ``plan_mix``
    for the options.
    """
    own = [source, text, doc_id]
    others = F.struct(F.lit(0).alias("-"), *[F.col(c) for c in docs.columns if c not in own])
    plan = plan_mix(docs.select(*own, others.alias("__others")), weights, source, text, doc_id, **options)
    size, taken = F.col("mix_size"), F.col("mix_taken")
    size = F.greatest(size, F.lit(1))
    rest = taken % size
    copies = F.ceil(taken / size).cast("int")
    rows = plan.where(taken > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1), copies)))
    partial = (rest > 0) & (F.col("__copy") == copies)
    words = split_words(F.col(text))
    start = (F.col("mix_from") + 1).cast("int")
    upto = F.slice(words, start, rest.cast("int"))
    wrapped = F.concat(upto, F.slice(words, F.lit(1), (rest - F.size(upto)).cast("int")))
    new = F.when(partial, F.array_join(wrapped, " ")).otherwise(F.col(text))
    return rows.select(*[new.alias(c) if c == text else F.col(c) if c in own else F.col("__others")[c].alias(c) for c in docs.columns])
