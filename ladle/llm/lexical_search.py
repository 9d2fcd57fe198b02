"""Ranked full-text search: the best documents for each of many queries.

``build_index`` writes an inverted index in segments of a few thousand documents.
``search`` sends every segment past blocks of queries.  In a segment, a query is
answered by a hybrid of term-at-a-time and document-at-a-time:

1. The lists of its rare terms are summed into accumulators, one term at a time.
2. The accumulators then count as one more sorted list, with their greatest sum
   as its bound, beside the long lists of common terms and their bounds.
3. Documents are taken in order, a block at a time.  Lists whose bounds together
   cannot reach the worst of the best documents so far propose none; they are
   only looked up for documents that can still get there.

A task carries its best documents from segment to segment, so later segments
skip more, and returns at most ``top`` a query.

A term's weight falls with the documents that have it, and its share grows with
its frequency in a document, less in long ones.  All scores are whole numbers,
so they are equal however the work is split.

Defined results: NULL texts and texts without terms match nothing; equal scores
rank by ascending key, NULL keys last; repeated documents are ranked each; a
query repeated with id and text is one query, and queries that share only the id
are ranked apart.  Terms are equal if their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ladle.llm.tables import map_batches, settle, small_side
from ladle.llm.textkit import Segments, byte_set, segments, utf8

NOT_LETTERS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
SEGMENT_BYTES = 1 << 23


def _terms(texts: pa.Array) -> Segments:
    return segments(*utf8(texts), breaks=NOT_LETTERS, fold_case=True)


def counted(terms: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, which of them each list entry has, and its row and count; by term, then row."""
    found, which = np.unique(terms.hash, return_inverse=True)
    rows = len(terms.first) - 1
    pairs, n = np.unique(which * rows + terms.row, return_counts=True)
    return found, pairs // max(rows, 1), pairs % max(rows, 1), n


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: keys and lengths of its documents, and its terms with their lists."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def segment(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = _terms(batch.column("text"))
        lengths = terms.counts
        found, term, place, n = counted(terms)
        docs = np.bincount(term, minlength=len(found))
        starts = np.cumsum(docs) - docs
        most = np.maximum.reduceat(n, starts) if len(found) else n
        shortest = np.minimum.reduceat(lengths[place], starts) if len(found) else n
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        packed = lambda values: pa.array([values.astype("<u4").tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays(
            [one(batch.column("key")), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
             one(pa.array(found.view(np.int64))), one(pa.array(docs.astype(np.int32))),
             *map(packed, (lengths, most, shortest, place, n))],
            ["keys", "n_docs", "n_terms", "terms", "docs", "lengths", "most", "shortest", "places", "counts"])

    kind = rows.schema["key"].dataType.simpleString()
    return settle(map_batches(
        rows, segment, f"keys array<{kind}>, n_docs long, n_terms long, terms array<long>, docs array<int>, "
        "lengths binary, most binary, shortest binary, places binary, counts binary", SEGMENT_BYTES), "term-index", group_rows=1)


def share(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A term's part of its weight, in millionths, for its count in documents of the given size measure."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * sizes)


@dataclass
class Segment:
    """A segment's documents and lists, ready for queries."""

    sizes: np.ndarray
    terms: np.ndarray
    ends: np.ndarray
    most: np.ndarray
    shortest: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, row: dict, total_docs: int, total_terms: int) -> Segment:
        wide = lambda name: np.frombuffer(row[name], "<u4").astype(np.int64)
        size = lambda lengths: 75 + 25 * lengths * total_docs // max(total_terms, 1)
        return cls(size(wide("lengths")), row["terms"].view(np.uint64), np.append(0, np.cumsum(row["docs"], dtype=np.int64)),
                   wide("most"), size(wide("shortest")), wide("places"), wide("counts"))

    def scores(self, entries: slice | np.ndarray, weight: int | np.ndarray) -> np.ndarray:
        return weight * share(self.counts[entries], self.sizes[self.places[entries]])

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int, least: int, block: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that can be among the ``top``, given that ``least`` is needed."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        here = np.flatnonzero(self.terms[at] == terms) if len(self.terms) else at[:0]
        at, weights = at[here], weights[here]
        size = self.ends[at + 1] - self.ends[at]
        short = size * 32 <= len(self.sizes)

        # Rare terms, one at a time, into accumulators.
        n = size[short]
        entries = np.repeat(self.ends[at[short]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        sums = np.zeros(len(self.sizes), np.int64)
        np.add.at(sums, self.places[entries], self.scores(entries, np.repeat(weights[short], n)))
        summed = np.flatnonzero(sums)

        # All lists by bound; the accumulators are one of them, marked by -1.
        lists = np.append(np.flatnonzero(~short), -1)
        bounds = np.append(weights[~short] * share(self.most[at[~short]], self.shortest[at[~short]]), sums.max(initial=0))
        order = np.argsort(bounds, kind="stable")
        lists, reach = lists[order].tolist(), np.cumsum(bounds[order])
        spans = [summed if i < 0 else self.places[self.ends[at[i]]:self.ends[at[i] + 1]] for i in lists]
        found, points = [], []
        best = np.zeros(0, np.int64)
        for low in range(0, len(self.sizes), block):
            first = int(np.searchsorted(reach, max(least, 1)))  # lists before it cannot reach ``least`` together
            if first == len(lists):
                break
            cuts = [np.searchsorted(s, (low, low + block)) for s in spans[first:]]
            seen = np.zeros(block, bool)
            for s, (a, b) in zip(spans[first:], cuts):
                seen[s[a:b] - low] = True
            places = np.flatnonzero(seen) + low
            total = np.zeros(len(places), np.int64)
            for j in range(len(lists) - 1, -1, -1):
                if j < first or len(places) < 64:  # drop documents that the lists left cannot lift
                    able = total + reach[j] >= least
                    places, total = places[able], total[able]
                if not len(places):
                    break
                if lists[j] < 0:
                    total += sums[places]
                    continue
                where = np.minimum(np.searchsorted(spans[j], places), len(spans[j]) - 1)
                hit = spans[j][where] == places
                i = lists[j]
                total[hit] += self.scores(self.ends[at[i]] + where[hit], weights[i])
            good = (total >= max(least, 1))
            found.append(places[good])
            points.append(total[good])
            best = np.sort(np.append(best, total[good]))[-top:]
            if len(best) == top:
                least = max(least, int(best[0]))
        if not found:
            return summed[:0], summed[:0]
        places, total = np.concatenate(found), np.concatenate(points)
        return places[total >= least], total[total >= least]


def weigh_queries(queries: DataFrame, index: DataFrame, total_docs: int, key: str, text: str, block_queries: int,
                  broadcast_rows: int) -> DataFrame:
    """One row per block of queries: their ids, text hashes, terms, and terms' weights times repeats."""
    rows = queries.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).dropDuplicates().select(
        "id", F.xxhash64("text").alias("hash"), "text")

    def split(batch: pa.RecordBatch) -> pa.Table:
        found, term, row, n = counted(_terms(batch.column("text")))
        rows = pa.array(row)
        return pa.table({"id": batch.column("id").take(rows), "hash": batch.column("hash").take(rows),
                         "term": pa.array(found.view(np.int64)[term]), "repeats": pa.array(n)})

    kind = rows.schema["id"].dataType.simpleString()
    terms = settle(map_batches(rows, split, f"id {kind}, hash long, term long, repeats long"), "query-terms")
    wanted = small_side(settle(terms.select("term").distinct(), "wanted-terms"), broadcast_rows)
    lists = index.select(F.explode(F.arrays_zip("terms", "docs")).alias("l")).select(
        F.col("l.terms").alias("term"), F.col("l.docs").alias("docs"))
    held = lists.join(wanted, "term").groupBy("term").agg(F.sum("docs").alias("docs"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total_docs + 2) / (2.0 * F.col("docs") + 1)))
    weighed = settle(terms.join(held, "term").select("id", "hash", "term", (weight * F.col("repeats")).alias("weight")),
                     "weighed-terms")
    whole = weighed.groupBy("id", "hash").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    blocks = -(-rows.count() // block_queries) or 1
    return settle(whole.groupBy(F.pmod(F.xxhash64("id", "hash"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "hash", "terms", "weights")).alias("queries")).drop("block"), "query-blocks")


def search(index: DataFrame, queries: DataFrame, top: int = 20, key: str = "item_id", text: str = "text",
           block_queries: int = 1000, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The ``top`` documents with a score above 0 for each query: item_id, rank, doc_id, score."""
    sums = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    total_docs, total_terms = sums.docs or 0, sums.terms or 0
    blocks = weigh_queries(queries, index, total_docs, key, text, block_queries, broadcast_rows)
    # Every segment meets every block: a stated set of queries, a thousand of them to a row.
    met = index.drop("n_docs", "n_terms").crossJoin(small_side(blocks, 16))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple, list[tuple]] = {}
        for batch in batches:
            for row in range(len(batch)):
                at = lambda name: batch.column(name)[row]
                packed = {c: at(c).as_buffer() for c in ("lengths", "most", "shortest", "places", "counts")}
                segment = Segment.of(packed | {c: at(c).values.to_numpy() for c in ("terms", "docs")}, total_docs, total_terms)
                keys = at("keys").values
                for query in at("queries").values:
                    name = (query["id"].as_py(), query["hash"].as_py())
                    held = best.get(name, [])
                    least = -held[-1][0] if len(held) == top else 1
                    places, scores = segment.best(query["terms"].values.to_numpy().view(np.uint64),
                                                  query["weights"].values.to_numpy(), top, least)
                    if len(places):
                        found = [(-s, k is None, k) for s, k in zip(scores.tolist(), keys.take(pa.array(places)).to_pylist())]
                        best[name] = sorted(held + found, key=lambda f: f if f[2] is not None else f[:2])[:top]
        rows = [(*name, k, -s) for name, found in best.items() for s, _, k in found]
        ids, hashes, docs, scores = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(hashes, pa.int64()), pa.array(docs, key_type),
                                          pa.array(scores, pa.int64())], ["id", "hash", "doc_id", "score"])

    of = lambda field: field.dataType.elementType
    id_kind, key_kind = of(blocks.schema["queries"])["id"].dataType, of(index.schema["keys"])
    id_type, key_type = to_arrow_type(id_kind), to_arrow_type(key_kind)
    made = met.mapInArrow(answer, f"id {id_kind.simpleString()}, hash long, doc_id {key_kind.simpleString()}, score long")
    order = Window.partitionBy("id", "hash").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return made.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("id").alias("item_id"), "rank", "doc_id", "score")
