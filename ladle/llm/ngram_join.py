"""Exact Jaccard self-join of documents by their word shingles: a grouped prefix join.

Two sets of Jaccard similarity t or more share an element among the first few
(about 1 - t of them) in any common order, their prefixes.  Frequent shingles
come last in the order, so prefixes hold rare ones.

1. Documents of equal sets become one class, and classes of equal prefix and
   size one group.
2. Prefix shingles are joined between groups.  Groups that share a shingle are
   not paired with each other but with the smallest of them, its head, so a
   large family of copies costs one pair a member.
3. Pairs are expanded to the groups' classes.  Small bitmaps rule out most false
   pairs, and the others are verified on the whole sets.
4. What the heads did not settle is paired directly: classes that share a
   prefix shingle but are not connected yet.  Jaccard distance is a metric, so
   two classes whose distances to the head differ too much need no comparison.

The result is exact up to 64-bit hash collisions: no link is lost.

Defined results: NULL texts and texts without words are empty sets, linked with
nothing; a text of fewer words than a shingle is one shingle; rows of equal
text are linked whatever their keys; a component is named by its smallest key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.components import components
from ladle.llm.tables import map_batches, settle, slices, small_side
from ladle.llm.textkit import among, mix, runs, segments, utf8


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and each text's range in them."""
    words = segments(*utf8(texts), fold_case=True)
    keys, at = runs(words, size)
    found, rows = [keys], [words.row[at]]
    for n in range(1, size):
        keys, at = runs(words, n)
        whole = words.counts[words.row[at]] == n
        found.append(keys[whole])
        rows.append(words.row[at[whole]])
    keys, row = np.concatenate(found), np.concatenate(rows)
    if len(found[0]) < len(keys):  # rows of one short shingle go to their places
        order = np.argsort(row, kind="stable")
        keys, row = keys[order], row[order]
    edges = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
    for a, b in zip(edges, edges[1:]):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return keys[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def frequent_shingles(texts: DataFrame, size: int, most: int) -> np.ndarray:
    """The shingles seen most often together in a batch, rarest first; at most ``most``.

    They only set the order of shingles, so a shingle missed costs time, not links.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        chosen, seen = [], set()
        for part in slices(batch):
            keys, first = shingle_sets(part.column("text"), size)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys))])
            for a, b, total in zip(first, first[1:], (sums[first[1:]] - sums[first[:-1]]).tolist()):
                if total not in seen:  # equal sets count once: they become one class
                    seen.add(total)
                    chosen.append(keys[a:b])
        found, n = np.unique(np.concatenate(chosen or [np.zeros(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(found[n > 2].view(np.int64)), pa.array(n[n > 2].astype(np.int64))], ["shingle", "n"])

    # Large parts: counted in small ones, common shingles would look rare.
    top = map_batches(texts, count, "shingle long, n long", most_bytes=1 << 24).groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "shingle").limit(most).select("shingle").toArrow()
    return top["shingle"].to_numpy().astype(np.int64)[::-1].copy().view(np.uint64)


def parities(keys: np.ndarray, row: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A bitmap of each set, of about one bit a shingle: whether an odd number of shingles falls on the bit.

    Where two sets' bitmaps differ, the sets differ, so they bound the difference from below.
    """
    size = np.left_shift(1, np.maximum(6, np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)))
    start = np.concatenate([[0], np.cumsum(size)])
    place = start[row] + (keys & (size[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(place, minlength=int(start[-1])) & 1
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(np.packbits(odd.astype(bool)))])


def least_difference(a: bytes, b: bytes) -> int:
    """Fewest elements in which the sets of two bitmaps differ."""
    x, y = (np.frombuffer(v, np.uint8) for v in (a, b))
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):  # the upper half falls on the lower when the bitmap is halved
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def prefixes(docs: DataFrame, size: int, percent: int, most_frequent: int, key: str, text: str) -> DataFrame:
    """Per row: key, owner (a hash of key and text), number of shingles, set (a hash of them all), and the prefix."""
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("owner"),
                       F.col(text).cast("string").alias("text"))
    common = frequent_shingles(rows.select("text"), size, most_frequent)
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order + 1))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        common, rank = shared.value
        keys, first = shingle_sets(batch.column("text"), size)
        counts = np.diff(first)
        row = np.repeat(np.arange(len(counts)), counts)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys))])
        whole = mix(sums[first[1:]] - sums[first[:-1]] + counts.astype(np.uint64))
        late = np.zeros(len(keys), np.int64)
        known = np.flatnonzero(among(keys, common))
        late[known] = rank[np.searchsorted(common, keys[known])]
        order = np.arange(len(keys))
        for i in np.unique(row[known]):
            a, b = first[i], first[i + 1]
            order[a:b] = a + np.argsort(late[a:b], kind="stable")
        length = np.where(counts > 0, counts + (-counts * percent // 100) + 1, 0)
        inside = np.arange(len(keys)) - first[row] < length[row]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                                         pa.array(keys[order][inside].view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("owner"), pa.array(counts), pa.array(whole.view(np.int64)), lists,
             parities(keys, row, counts)], ["key", "owner", "n", "set", "prefix", "bits"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(rows, cut, f"key {kind}, owner long, n long, set long, prefix array<long>, bits binary").withColumn(
        "group", F.xxhash64("prefix", "n"))


def near_size(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def read_sets(docs: DataFrame, classes: DataFrame, size: int, key: str, text: str, broadcast_rows: int) -> DataFrame:
    """The shingles of the given classes, from the text of one document of each."""
    wanted = small_side(classes.select("set", "owner"), broadcast_rows)
    texts = docs.select(F.xxhash64(key, text).alias("owner"), F.col(text).cast("string").alias("text")).join(
        wanted, "owner").select("set", "text").dropDuplicates(["set"])

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, first = shingle_sets(batch.column("text"), size)
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys.view(np.int64)))
        return pa.RecordBatch.from_arrays([batch.column("set"), lists], ["set", "shingles"])

    return settle(map_batches(texts, read, "set long, shingles array<long>"), "shingle-sets")


def sift(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with the least Jaccard distance that their bitmaps allow, and whether that is near enough."""
    left, right = (classes.select(F.col("set").alias(c), F.col("n").alias(f"{c}_n"), F.col("bits").alias(f"{c}_bits"))
                   for c in ("a", "b"))

    def bound(batch: pa.RecordBatch) -> pa.RecordBatch:
        apart = np.array([*map(least_difference, batch.column("a_bits").to_pylist(), batch.column("b_bits").to_pylist())],
                         np.int64)
        both = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
        near = apart * (100 + percent) <= both * (100 - percent)
        return pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(2 * apart / (both + apart)),
                                           pa.array(near)], ["a", "b", "least", "near"])

    return settle(map_batches(pairs.select("a", "b").join(left, "a").join(right, "b"), bound,
                              "a long, b long, least double, near boolean"), "sifted-pairs")


def verify(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int, key: str, text: str,
           broadcast_rows: int) -> DataFrame:
    """Pairs (a, b) with bounds of their Jaccard distance, and whether they are similar by their whole sets.

    Whole sets are read only for pairs that their bitmaps leave open.
    """
    sifted = sift(pairs, classes, percent)
    left_open = sifted.where("near").select("a", "b")
    needed = left_open.select(F.col("a").alias("set")).union(left_open.select("b")).distinct()
    sets = read_sets(docs, settle(classes.join(needed, "set").select("set", "owner"), "needed-sets"),
                     size, key, text, broadcast_rows)
    left, right = (sets.select(F.col("set").alias(c), F.col("shingles").alias(f"{c}_set")) for c in ("a", "b"))

    def overlap(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = ([x.values.to_numpy() for x in batch.column(f"{c}_set")] for c in ("a", "b"))
        shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
        joint = np.array([*map(len, a)], np.int64) + np.array([*map(len, b)], np.int64) - shared
        distance = pa.array(1 - shared / np.maximum(joint, 1))
        return pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), distance, distance,
                                           pa.array(100 * shared >= percent * joint)], ["a", "b", "least", "most", "similar"])

    exact = map_batches(left_open.join(left, "a").join(right, "b"), overlap,
                        "a long, b long, least double, most double, similar boolean")
    return settle(exact.union(sifted.where("not near").select("a", "b", "least", F.lit(1.0), F.lit(False))), "verified-pairs")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                    most_frequent: int = 1 << 18, broadcast_rows: int = 500_000) -> DataFrame:
    """Per row of docs: doc_id, owner (a hash of key and text), n_shingles, component_id, and component,
    a hash that names the component where keys are missing or repeated (NULL for an empty set)."""
    rows = settle(prefixes(docs, size, percent, most_frequent, key, text), "shingle-prefixes")
    found = rows.where("n > 0")
    classes = settle(found.groupBy("set").agg(F.min("owner").alias("owner"), F.min("n").alias("n"),
                                              F.min("group").alias("group"), F.min("key").alias("key"), F.first("bits").alias("bits")),
                     "set-classes")

    # Groups that share a prefix shingle.  The head of a shingle is the group that shares the
    # largest part of its own prefix: edits bring new shingles, so that is the least edited copy.
    alike = Window.partitionBy("shingle")
    postings = found.groupBy("group").agg(F.first("prefix").alias("prefix"), F.first("n").alias("n")).select(
        F.posexplode("prefix").alias("place", "shingle"), "group", "n")
    met = settle(postings.withColumns({"low": F.min("group").over(alike), "high": F.max("group").over(alike)}).where(
        "low != high").select("shingle", "group", "n", "place"), "met-shingles")
    central = met.groupBy("group").agg((F.count("*") / F.first("n")).alias("part"))
    chosen = met.join(central, "group").groupBy("shingle").agg(
        F.max(F.struct("part", "group")).getField("group").alias("head"))
    shared = met.join(chosen, "shingle").select("shingle", "group", "head", "place")
    inner = classes.groupBy("group").count().where("count > 1").select(
        F.col("group").alias("shingle"), "group", F.col("group").alias("head"), F.lit(0).alias("place"))
    shared = settle(shared.union(inner), "shared-shingles")

    # Expand groups to their classes; a head group stands for its smallest class.
    heads = classes.groupBy("group").agg(F.min(F.struct("set", "n")).alias("h")).select(
        F.col("group").alias("head"), F.col("h.set").alias("a"), F.col("h.n").alias("a_n"))
    member = classes.select("group", F.col("set").alias("b"), F.col("n").alias("b_n"))
    pairs = settle(shared.select("group", "head").distinct().join(member, "group").join(heads, "head").where(
        (F.col("a") != F.col("b")) & near_size(F.col("a_n"), F.col("b_n"), percent)).select("a", "b").distinct(),
        "head-pairs")
    check = lambda found: verify(found, docs, classes, size, percent, key, text, broadcast_rows)
    checked = check(pairs)
    joined = components(checked.where("similar"))

    # Classes that share a shingle but are still apart, with their distances to the shingle's head.
    part = joined.select(F.col("node").alias("b"), "component")
    far = checked.select("a", "b", "least", "most")
    placed = shared.join(member, "group").join(heads, "head").join(part, "b", "left").join(far, ["a", "b"], "left").select(
        "shingle", F.col("b").alias("set"), F.col("b_n").alias("n"), (F.col("b_n") - F.col("place")).alias("rest"), F.coalesce("component", "b").alias("component"),
        *[F.when(F.col("a") == F.col("b"), 0.0).otherwise(F.coalesce(c, F.lit(unknown))).alias(c)
          for c, unknown in (("least", 0.0), ("most", 1.0))])
    placed = settle(placed, "placed-classes")
    apart = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("shingle")
    open_ = settle(placed.join(apart, "shingle"), "open-classes")
    x, y = open_.alias("x"), open_.alias("y")
    apart_by = F.greatest(F.col("x.least") - F.col("y.most"), F.col("y.least") - F.col("x.most"))
    # If the shingle is their first in common, they share no more than what follows it.
    enough = F.least("x.rest", "y.rest") * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent
    rest = x.join(y, enough & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.set") < F.col("y.set"))
                  & (F.col("x.component") != F.col("y.component")) & near_size(F.col("x.n"), F.col("y.n"), percent)
                  & (apart_by <= 1 - percent / 100 + 1e-9)).select(
        F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
    known = checked.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = check(settle(rest.join(known, ["a", "b"], "left_anti"), "open-pairs"))
    joined = components(checked.where("similar").union(more.where("similar")))

    named = classes.join(joined.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "key", F.coalesce("component", "set").alias("component"))
    names = named.groupBy("component").agg(F.min("key").alias("component_id"))
    ids = settle(named.join(names, "component").select("set", "component", "component_id"), "component-names")
    return rows.select("key", "owner", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(
        ids, "set", "left").select(F.col("key").alias("doc_id"), "owner", F.col("n").alias("n_shingles"),
                                   F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
                                   "component")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest key; columns unchanged."""
    rows = near_duplicates(docs, key, text, **options)
    first = rows.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "owner")).alias("first")).select("first.owner")
    kept = settle(first.union(rows.where("component is null").select("owner")).distinct(), "kept-documents")
    owner = F.xxhash64(key, text)
    return docs.select(F.struct("*").alias("doc"), owner.alias("owner")).join(kept, "owner").dropDuplicates(
        ["owner"]).select("doc.*")
