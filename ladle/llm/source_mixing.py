"""Mixes sources to target weights, in fixed-length blocks of words.

1. Each source's documents, in pseudorandom order, are one stream of words,
   packed into blocks of equal length; a document may lie in several blocks.
2. Each output shard draws how many blocks it takes from each source: the whole
   part of the expected number, and the remainder by a multinomial draw.
3. A source's slots, over all shards, are mapped to its blocks by pseudorandom
   permutations of the block numbers, a new one for each pass over the source,
   so no block is used twice before all are used once.
4. Slots and blocks are joined by block number.

Everything is DataFrame expressions, and hashes of a seed stand for dice, so the
same documents give the same mix.

A source's target is its weight's share of all words, but at most max_repeats
times its own words; what is above that goes to the other sources by weight.

Defined results: a NULL source is a source, the last in order; NULL, empty and
wordless texts are in no block; rows without a key and repeated rows are mixed
each; a corpus without words gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.llm.tables import running_totals, settle, small_side

BREAKS = " \t\n\v\f\r"
ROUNDS = 12
UNIT = 1 << 32  # a whole block, in draws


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    marks = F.regexp_replace(text.cast("string"), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")
    return F.coalesce(F.octet_length(F.ltrim(marks, F.lit(BREAKS))), F.lit(0)).cast("long")


def permuted(place: Column, n: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to n - 1, chosen by the key, puts ``place``.

    In each round every place has a partner at a random distance, and a random
    bit decides for the pair whether they swap; so it is one to one for any n.
    """
    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), n) - at, n)
        swapped = F.xxhash64(turn, F.greatest(at, partner), *key).bitwiseAND(F.lit(1)) == 1
        return F.when(swapped, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place.cast("long"), swap)


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for the distinct values of ``source``, dealt in turn in code-point order, NULL last."""
    numbered = running_totals(sources.select("source").distinct(), [F.asc_nulls_last("source")],
                              {"number": F.lit(1)}, "source-numbers")
    turn = F.array(*map(F.lit, cycle))
    return numbered.select("source", F.get(turn, F.pmod("number", F.lit(len(cycle))).cast("int")).cast("long").alias("weight"))


def share_out(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` from weight and source_size; only sums leave the cluster.

    Each turn finds more sources at their limit, until the level per weight is stable.
    """
    limit = F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, below = 0.0, None
    while True:
        above = limit > F.lit(level) * F.col("weight")
        row = sources.agg(F.sum(F.when(~above, limit)), F.sum(F.when(above, F.col("weight")))).first()
        if not row[1] or row[1] == below:
            break
        below, level = row[1], (total - (row[0] or 0)) / row[1]
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(float(level)) * F.col("weight")))


def draw_counts(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """(number, shard, taken): how many blocks each shard draws from each source.

    Of an expected 7.3 blocks 7 are certain; the shard's remainders are drawn with the fractions as chances.
    """
    expected = F.col("target") * F.col("n_blocks") / F.col("source_size") / shards
    parts = sources.where("target > 0").select("number", F.floor(expected).alias("whole"),
                                                ((expected - F.floor(expected)) * UNIT).cast("long").alias("chance"))
    ranges = settle(running_totals(parts, [F.col("number")], {"low": F.col("chance")}, "source-chances"), "source-chances")
    spread = ranges.agg(F.sum("chance").alias("all"), F.count("*").alias("n")).first()
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    sure = ranges.where("whole > 0").select("number", every, F.col("whole").alias("taken"))
    if not spread["all"]:
        return sure
    # A draw is a point on the line of all chances.  Points meet sources in cells of the
    # line, about as many as there are sources, instead of with each source in turn.
    cell = spread["all"] // spread.n + 1
    whole = F.lit(spread["all"])
    draws = sources.sparkSession.range(shards).select(F.col("id").alias("shard"), F.floor(
        (whole + F.pmod(F.xxhash64(F.lit(seed), F.lit("draws"), "id"), F.lit(UNIT))) / UNIT).alias("n")).where(
        "n > 0").select("shard", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("draw")).select(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "shard", "draw"), whole).alias("point"))
    cells = ranges.where("chance > 0").select("number", "low", (F.col("low") + F.col("chance")).alias("high"), F.explode(
        F.sequence(F.floor(F.col("low") / cell), F.floor((F.col("low") + F.col("chance") - 1) / cell))).alias("cell"))
    drawn = draws.withColumn("cell", F.floor(F.col("point") / cell)).join(cells, "cell").where(
        "low <= point and point < high").select("number", "shard", F.lit(1).cast("long").alias("taken"))
    return sure.union(drawn).groupBy("number", "shard").agg(F.sum("taken").alias("taken"))


def fill_slots(counts: DataFrame, sources: DataFrame, max_repeats: int, seed: int, broadcast_rows: int,
               task_slots: int = 50_000) -> DataFrame:
    """(number, block, shard, place): the block of every slot, mixed within its shard."""
    counted = running_totals(counts, [F.col("number"), F.col("shard")], {"before": F.col("taken")}, "drawn-counts")
    firsts = small_side(settle(counted.groupBy("number").agg(F.min("before").alias("own")), "slot-starts"), broadcast_rows)
    kept = counted.join(firsts, "number").join(
        small_side(sources.select("number", "n_blocks"), broadcast_rows), "number").select(
        "number", "shard", "n_blocks", (F.col("before") - F.col("own")).alias("first"),
        # A draw may ask a source at its limit for a few blocks too many.
        F.least("taken", F.col("n_blocks") * max_repeats - F.col("before") + F.col("own")).alias("taken")).where("taken > 0")
    placed = settle(running_totals(kept, [F.col("shard"), F.col("number")], {"at": F.col("taken")}, "shard-slots"), "shard-slots")
    shards = small_side(settle(placed.groupBy("shard").agg(F.min("at").alias("low"), F.sum("taken").alias("slots")),
                               "shard-sizes"), broadcast_rows)
    # A few rows become very many here: dealt out by their slots, not by their bytes.
    tasks = (placed.agg(F.sum("taken")).first()[0] or 0) // task_slots + 1
    each = placed.join(shards, "shard").repartition(tasks).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1)).alias("i"))
    slot = F.col("first") + F.col("i")
    turn = F.floor(slot / F.col("n_blocks"))
    return settle(each.select("number", permuted(slot - turn * F.col("n_blocks"), F.col("n_blocks"), F.lit(seed), F.col("number"), turn).alias("block"),
                       "shard", permuted(F.col("at") - F.col("low") + F.col("i"), F.col("slots"), F.lit(seed), F.col("shard")).alias("place")),
                  "filled-slots")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", text: str = "text",
                source: str = "source", max_repeats: int = 3, block_words: int = 128, shard_blocks: int = 1 << 16,
                seed: int = 42, broadcast_rows: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """The measured documents, and the mix.

    Documents: row (a number), doc_id, source, size (words), source_size, target (words of its source).
    Mix: shard, place (gapless from 0), at (word in the block), row, doc_id, first_word and n_words of the document.
    ``weights`` has the columns source and weight; by default 1, 2, 3 are dealt in turn.
    """
    sized = settle(docs.select(F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"),
                               word_count(F.col(text)).alias("size"), F.xxhash64(F.lit(seed), text).alias("text_hash")),
                   "document-sizes")
    sums = settle(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    weights = cycled_weights(sums) if weights is None else weights.select("source", F.col("weight").alias("weight"))
    w = settle(weights, "source-weights").withColumnRenamed("source", "named")
    weighed = sums.join(w, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0, ["weight"])
    numbered = settle(running_totals(weighed, [F.asc_nulls_last("source")], {"number": F.lit(1), "base": F.col("source_size")},
                                     "weighed-sources"), "weighed-sources")
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = settle(share_out(numbered, max_repeats).withColumn("n_blocks", blocks), "source-targets")

    ours = small_side(sources.withColumnRenamed("source", "named").drop("weight"), broadcast_rows)
    joined = sized.join(ours, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    order = [F.col("number"), F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.col("doc_id"), F.col("text_hash")]
    lined = settle(running_totals(joined, order, {"row": F.lit(1), "start": F.col("size")}, "document-places").withColumn(
        "start", F.col("start") - F.col("base")), "document-places")

    b = F.lit(block_words).cast("long")
    pieces = lined.where("size > 0").select("number", "row", "doc_id", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / b), F.floor((F.col("start") + F.col("size") - 1) / b))).alias("block"))
    low = F.greatest("start", F.col("block") * b)
    pieces = pieces.select("number", "block", "row", "doc_id", (low - F.col("block") * b).alias("at"), (low - F.col("start")).alias("first_word"),
                           (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * b) - low).alias("n_words"))
    wanted = sources.where("target > 0").agg(F.sum(F.col("target") * F.col("n_blocks") / F.col("source_size"))).first()[0] or 0
    counts = draw_counts(sources, max(1, round(wanted / shard_blocks)), seed)
    slots = fill_slots(counts, sources, max_repeats, seed, broadcast_rows)
    mix = slots.join(pieces, ["number", "block"]).select("shard", "place", "at", "row", "doc_id", "first_word", "n_words")
    return lined.select("row", "doc_id", "source", "size", "source_size", "target"), mix


def words_taken(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents with ``taken``, how many of their words the mix has, repeats counted."""
    used = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(used, "row", "left").fillna(0, ["taken"])
