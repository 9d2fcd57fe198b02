"""Removes passages that repeat across documents, by sliding runs of sentences.

From every sentence on, the shortest run of sentences that reaches min_words
words is hashed, and the hashes are joined over all documents.  The first place
of a run stays; at every other place its sentences are removed, so a shared
passage survives once.  Copies rarely begin and end with their host's sentences,
so each removed stretch then grows, word by word, while its words equal those
around the first place.

Words end at white space, and at ".", "!" or "?" before a capital.  A sentence
ends at ".", "!" or "?", or with its line.  Where none ends nearby, one is ended
at a word chosen by its hash, which falls alike in all copies, so long sentences
and lists do not hide a passage.  In scripts written without spaces every letter
is compared, and several count as one word.

Defined results: "first" is by document key, then by text hash, then by place; a
run that overlaps its own first place is no copy of it; a passage is sure to be
found if it holds a whole run, which is so from about 30 words on, and from
min_words if it begins and ends with sentences; a stretch grows by at most AROUND
words at either end, and no further than the passage at its first place; rows of
equal key and text are one document and are treated alike; NULL and empty texts
stay as they are; NULL keys come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.tables import map_batches, settle
from ladle.llm.textkit import Segments, byte_set, mix, segments, utf8

ENDS = byte_set(b".!?")
LINE = ord("\n")
NEAR = 6  # words without a sentence's end before one is made
AROUND = 64  # words compared beyond a removed stretch
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where letters of scripts without spaces begin, and the share of a word that each is."""
    at = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))  # three bytes each
    lead, second = data[at], data[at + 1]
    han = lead >= 0xE3  # and kana
    thai = (lead == 0xE0) & (second >= 0xB8)  # and Lao, Tibetan
    khmer = (lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))  # and Burmese
    share = np.select([han, thai | khmer], [0.5, 0.2], 0.0)
    return at[share > 0], share[share > 0]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Segments:
    """The words that passages are made of."""
    capital = (data >= 65) & (data <= 90)
    capital[:-1] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)  # such as "É"
    glued = np.flatnonzero(ENDS[data[:-1]] & capital[1:]) + 1  # "end.Start"
    letters, _ = unspaced(data)
    words = segments(data, np.unique(np.concatenate([offsets, glued, letters, letters + 3])))
    words.first = np.searchsorted(words.start, offsets)
    return words


def sentence_ends(data: np.ndarray, words: Segments) -> np.ndarray:
    """For each word, whether a sentence ends with it in the text itself."""
    out = np.zeros(len(words.hash), bool)
    if len(out):
        lines = np.flatnonzero(data == LINE)
        out[:-1] = np.searchsorted(lines, words.start[1:]) > np.searchsorted(lines, words.end[:-1])
        out |= ENDS[data[words.end - 1]]
    return out


def _spread(marks: np.ndarray, reach: int) -> np.ndarray:
    """Which places are within reach of a mark."""
    total = np.concatenate([np.zeros(reach + 1, np.int64), np.cumsum(marks), np.full(reach, marks.sum())])
    return total[2 * reach + 1:] > total[:-2 * reach - 1]


def _lowest_near(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Which hashes are the lowest of all within reach."""
    top = np.full(reach, np.iinfo(np.uint64).max)
    low, width, size = np.concatenate([top, hashes, top]), 2 * reach + 1, 1
    while size < width:
        step = min(size, width - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    return hashes == low


def sentence_runs(data: np.ndarray, words: Segments, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last, and hash of the shortest run of length words or more from each sentence on."""
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words.hash
    ends = sentence_ends(data, words)
    ends |= _lowest_near(words.hash, NEAR) & ~_spread(ends, NEAR)
    begins = np.unique(np.concatenate([np.flatnonzero(ends[:-1]) + 1, words.first[:-1][np.diff(words.first) > 0]]))
    edges = np.append(begins, n)
    at = np.searchsorted(edges, begins + length)
    stop = edges[np.minimum(at, len(edges) - 1)]
    inside = (at < len(edges)) & (stop <= words.first[words.row[begins] + 1])
    begins, stop = begins[inside], stop[inside]
    power = np.full(n, BASE)
    power[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(words.hash * np.multiply.accumulate(power)))
    power[1:] = UNBASE
    back = np.multiply.accumulate(power)
    return begins, stop, mix((sums[stop] - sums[begins]) * back[begins] + (stop - begins).astype(np.uint64))


def repeated_runs(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """Per document with a copied run: owner, and for each of its copied runs the first and the
    last place, and whose it was first (key and owner) and where."""
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("owner"), F.col(text).cast("string").alias("text"))

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("text"))
        words = split_words(data, offsets)
        begin, stop, run = sentence_runs(data, words, length)
        row = words.row[begin]
        take, first = pa.array(row), words.first[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(run.view(np.int64)), batch.column("key").take(take), batch.column("owner").take(take),
             pa.array(begin - first, pa.int32()), pa.array(stop - first, pa.int32())],
            ["run", "key", "owner", "begin", "stop"])

    kind = rows.schema["key"].dataType.simpleString()
    spots = settle(map_batches(rows, split, f"run long, key {kind}, owner long, begin int, stop int"), "sentence-runs")
    # Counted before the shuffle, so a passage in a third of all documents is no hot group.
    often = settle(spots.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select(F.col("run").alias("seen")),
                   "repeated-runs")
    found = settle(spots.join(often, F.col("run") == F.col("seen"), "left_semi"), "repeated-spots")
    firsts = settle(found.groupBy("run").agg(F.min(F.struct("key", "owner", "begin", "stop")).alias("first")).select(
        F.col("run").alias("seen"), "first"), "first-spots")
    later = found.join(firsts, F.col("run") == F.col("seen")).where(
        (F.col("owner") != F.col("first.owner")) | (F.col("begin") >= F.col("first.stop")))
    return later.groupBy("owner").agg(F.collect_set(F.struct(
        "begin", "stop", F.col("first.key").alias("key"), F.col("first.owner").alias("source"),
        F.col("first.begin").alias("at"))).alias("copies"))


def stretches(copied: DataFrame) -> DataFrame:
    """Runs that follow one another here and in the same source, joined: owner, begin, stop, key, source, at."""
    def join(batch: pa.RecordBatch) -> pa.Table:
        lists = batch.column("copies")
        flat = lists.flatten()
        begin, stop, source, at = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("begin", "stop", "source", "at"))
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        order = np.lexsort((begin, at - begin, source, row))
        begin, stop, source, at, row = (x[order] for x in (begin, stop, source, at, row))
        new = np.ones(len(row), bool)
        new[1:] = ((row[1:] != row[:-1]) | (source[1:] != source[:-1]) | (at[1:] - begin[1:] != at[:-1] - begin[:-1])
                   | (begin[1:] > stop[:-1]))
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(row)) - 1
        return pa.table({"owner": batch.column("owner").take(pa.array(row[head])), "begin": begin[head], "stop": stop[last],
                         "key": flat.field("key").take(pa.array(order[head])), "source": source[head], "at": at[head]})

    kind = copied.schema["copies"].dataType.elementType["key"].dataType.simpleString()
    return map_batches(copied, join, f"owner long, begin int, stop int, key {kind}, source long, at int")


def surroundings(docs: DataFrame, edges: DataFrame, key: str, text: str) -> DataFrame:
    """The words at each asked edge of a source: those before it, nearest first, or those from it on."""
    asked = edges.groupBy("source").agg(F.collect_set(F.struct("edge", "ahead")).alias("edges"))
    texts = docs.select(F.xxhash64(key, text).alias("owner"), F.col(text).cast("string").alias("text")).join(
        asked, F.col("owner") == F.col("source")).select("source", "edges", "text").dropDuplicates(["source"])

    def read(batch: pa.RecordBatch) -> pa.Table:
        words = split_words(*utf8(batch.column("text")))
        lists = batch.column("edges")
        flat = lists.flatten()
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        hashes, around = words.hash.astype("<u4"), []
        for r, edge, ahead in zip(row.tolist(), flat.field("edge").to_pylist(), flat.field("ahead").to_pylist()):
            low, high = words.first[r], words.first[r + 1]
            spot = low + edge
            near = hashes[spot:min(high, spot + AROUND)] if ahead else hashes[max(low, spot - AROUND):spot][::-1]
            around.append(near.tobytes())
        return pa.table({"source": batch.column("source").take(pa.array(row)), "edge": flat.field("edge"),
                         "ahead": flat.field("ahead"), "words": pa.array(around, pa.binary())})

    return settle(map_batches(texts, read, "source long, edge int, ahead boolean, words binary"), "source-edges")


def copied_stretches(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """Per document with a copied passage: owner, and its stretches with the words around their sources."""
    found = settle(stretches(repeated_runs(docs, length, key, text)), "copied-stretches").withColumn(
        "after", F.col("at") + F.col("stop") - F.col("begin"))
    edges = found.select("source", F.col("at").alias("edge"), F.lit(False).alias("ahead")).union(
        found.select("source", "after", F.lit(True))).distinct()
    near = surroundings(docs, edges, key, text)
    side = lambda ahead, edge, name: near.where(F.col("ahead") == ahead).select(
        "source", F.col("edge").alias(edge), F.col("words").alias(name))
    both = found.join(side(False, "at", "before"), ["source", "at"]).join(side(True, "after", "behind"), ["source", "after"])
    return settle(both.groupBy("owner").agg(F.collect_list(F.struct("begin", "stop", "before", "behind")).alias("stretches"),
                                            F.collect_set("key").alias("copied_from")), "copied-passages")


def _alike(own: np.ndarray, other: bytes) -> int:
    """How many words are equal before the first that differs."""
    theirs = np.frombuffer(other, "<u4")
    n = min(len(own), len(theirs))
    differ = np.flatnonzero(own[:n] != theirs[:n])
    return int(differ[0]) if len(differ) else n


def cut_text(text: str, found: list[dict], length: int) -> tuple[str, int]:
    """The text without the given stretches, grown to their edges, and from how many sentences words went."""
    data, offsets = utf8(pa.array([text]))
    words = split_words(data, offsets)
    hashes = words.hash.astype("<u4")
    covered = np.zeros(len(words.hash) + 2, bool)  # a word more at either end
    for s in found:
        low = s["begin"] - _alike(hashes[max(0, s["begin"] - AROUND):s["begin"]][::-1], s["before"])
        covered[low + 1:s["stop"] + _alike(hashes[s["stop"]:s["stop"] + AROUND], s["behind"]) + 1] = True
    letters, share = unspaced(data)
    if len(letters):  # a few letters are a name, not a passage
        weight = np.ones(len(words.hash))
        weight[np.searchsorted(words.start, letters)] = share
        total = np.append(0, np.cumsum(weight))
        edges = np.flatnonzero(covered[1:] != covered[:-1])
        for a, b in zip(edges[::2], edges[1::2]):
            if total[b] - total[a] < min(length, b - a):
                covered[a + 1:b + 1] = False
    covered = covered[1:-1]
    sentence = np.append(0, np.cumsum(sentence_ends(data, words)[:-1]))
    kept = np.ones(len(data), bool)
    kept[words.start[0]:] = np.repeat(~covered, np.diff(np.append(words.start, len(data))))
    return data[kept].tobytes().decode(), len(np.unique(sentence[covered]))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             min_words: int = 12) -> DataFrame:
    """The documents' columns as struct ``doc``, with ``text`` (cut), ``n_removed``, the number of sentences cut
    wholly or in part, and ``copied_from``: the keys of the documents where the removed passages come first."""
    found = copied_stretches(docs, min_words, key, text)
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(key, text).alias("of"),
                       F.col(text).cast("string").alias("text"))
    joined = rows.join(found, F.col("of") == F.col("owner"), "left").select("doc", "text", "stretches", "copied_from")
    origin = joined.schema["copied_from"].dataType.simpleString()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, removed = batch.column("text").to_pylist(), [0] * len(batch)
        for i, found in enumerate(batch.column("stretches")):
            if found.is_valid:
                texts[i], removed[i] = cut_text(texts[i], found.as_py(), min_words)
        copied = batch.column("copied_from")
        copied = pc.if_else(pa.array([n > 0 for n in removed], pa.bool_()), copied, pa.scalar(None, copied.type))
        return pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, batch.column("text").type),
                                           pa.array(removed, pa.int64()), copied],
                                          ["doc", "text", "n_removed", "copied_from"])

    doc = joined.schema["doc"].dataType.simpleString()
    return map_batches(joined, cut, f"doc {doc}, text string, n_removed long, copied_from {origin}")
