"""Quality rules whose cutoffs follow the data of each language and source.

Fixed cutoffs fail on corpora that mix languages and sites: what is odd in one
is normal in another.  Here each measure's cutoff is an upper fence (median
plus a multiple of an upper quantile's distance) read from KLL quantile
sketches of its language and source.  Sketches merge, so a hot source is summed
before the shuffle, and a source with few documents leans on the merged sketch
of its language.  The cutoffs are then joined back to filter the documents.

Defined results: NULL and empty texts have no words and fail; NULL language or
source is a group of its own; repeated rows are judged alike; an empty table
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.llm.tables import map_batches, settle, small_side
from ladle.llm.textkit import IS_SPACE, byte_set, per_row, repeated, runs, segments, utf8

SYMBOLS = byte_set(b"#*$%&|<>")
NEWLINE = byte_set(b"\n")



@dataclass(frozen=True)
class Fence:
    """A measure's cutoff: its median plus ``reach`` times the distance from there to an upper quantile.

    ``least`` is the smallest distance allowed, for measures that are 0 in most texts.
    """

    quantile: float
    reach: float
    least: float = 0.0


# Measures that spread around a median take their spread from the upper quartile.
# Repetition is rare, so its spread shows only in the highest hundredth.  Clean text
# has next to no symbols: their share needs a fixed room of one in 25 characters.
FENCES = {"word_length": Fence(0.75, 10), "upper_share": Fence(0.75, 30), "repeat_share": Fence(0.99, 4),
          "dup_line_share": Fence(0.99, 4), "symbol_share": Fence(0.75, 4, least=0.04)}


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines, words in repeated
    three-word windows, and capital letters and lines for the shares."""
    data, offsets = utf8(texts)
    words = segments(data, offsets)
    lines = segments(data, offsets, NEWLINE)
    spaces = IS_SPACE[data]
    with_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    _, later = repeated(lines.hash, lines.row)
    keys, at = runs(words, 3)
    again, _ = repeated(keys, words.row[at])
    covered = np.zeros(len(words.hash), bool)
    for j in range(3):
        covered[at[again] + j] = True
    return {
        "n_words": words.counts,
        "word_chars": per_row(~spaces & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_row(SYMBOLS[data], offsets),
        "n_dup_lines": per_row(later & with_word, lines.first),
        "n_repeat_words": per_row(covered, words.first),
        "n_lines": per_row(with_word, lines.first),
        "n_upper": per_row((data >= 65) & (data <= 90), offsets),
    }


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents' columns as struct ``doc`` and the counts of each text as struct ``m``."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).cast("string").alias("text"))
    kind = "struct<" + ",".join(f"{c}:bigint" for c in measure_texts(pa.array([""]))) + ">"

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = measure_texts(batch.column("text"))
        made = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in counts.values()], list(counts))
        return pa.RecordBatch.from_arrays([batch.column("doc"), made], ["doc", "m"])

    return map_batches(rows, add, f"doc {rows.schema['doc'].dataType.simpleString()}, m {kind}")


def shares() -> dict[str, Column]:
    """The size-free measures that the adaptive rules compare, from struct ``m``."""
    over = lambda a, b: F.coalesce(F.try_divide(F.col(f"m.{a}").cast("double"), F.col(f"m.{b}")), F.lit(0.0))
    return {"symbol_share": over("n_symbols", "word_chars"), "upper_share": over("n_upper", "word_chars"),
            "repeat_share": over("n_repeat_words", "n_words"), "dup_line_share": over("n_dup_lines", "n_lines"),
            "word_length": over("word_chars", "n_words")}


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or mostly repeated three-word windows."""
    m = F.col("m")
    return (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeat_percent * m.n_words)


def cutoffs(measured: DataFrame, by: tuple[str, str] = ("lang", "source"), prior: int = 100) -> DataFrame:
    """One row per language and source: the greatest accepted value of each measure.

    Sketches cover every document that passes the base rules.  A source's fence is
    averaged with its language's, which counts as ``prior`` documents, so it gains
    weight with every document.  It may lie at most twice as far from the language's
    median as the language's fence, so a source made mostly of junk does not set its
    own standard.
    """
    lang, source = by
    rows = measured.where(~base_failed()).select(
        F.col(f"doc.{lang}").alias("lang"), F.col(f"doc.{source}").alias("source"),
        *[v.alias(k) for k, v in shares().items()])
    own = settle(rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in FENCES]), "quality-sketches")
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(k).alias(f"{k}_all") for k in FENCES])

    def limit(measure: str, fence: Fence) -> Column:
        def at(sketch: str) -> tuple[Column, Column]:
            middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, fence.quantile))
            return middle, F.greatest(fence.reach * (upper - middle), F.lit(fence.least))

        (middle, room), (middle_all, room_all) = at(measure), at(f"{measure}_all")
        # In this form, equal fences blend to exactly their value, which a text may have.
        fence_all = middle_all + room_all
        blended = fence_all + (middle + room - fence_all) * F.col("n") / (F.col("n") + prior)
        return F.least(blended, middle_all + 2 * room_all)

    joined = own.join(whole.withColumnRenamed("lang", "lang_all"), F.col("lang").eqNullSafe(F.col("lang_all")))
    return joined.select("lang", "source", *[limit(k, f).alias(f"max_{k}") for k, f in FENCES.items()])


def judge(measured: DataFrame, limits: DataFrame, by: tuple[str, str] = ("lang", "source"),
          broadcast_rows: int = 100_000) -> DataFrame:
    """Add ``base_failed`` and ``kept`` by joining each document to its group's cutoffs.

    The cutoffs are broadcast up to broadcast_rows groups and shuffled beyond.
    A group without cutoffs has no document that passes the base rules.
    """
    limits = small_side(settle(limits, "quality-cutoffs"), broadcast_rows)
    lang, source = (F.col(f"doc.{c}") for c in by)
    rated = measured.withColumn("base_failed", base_failed())
    joined = rated.join(limits, lang.eqNullSafe(limits["lang"]) & source.eqNullSafe(limits["source"]), "left")
    within = [F.coalesce(v <= F.col(f"max_{k}"), F.lit(False)) for k, v in shares().items()]
    verdict = ~F.col("base_failed")
    for rule in within:
        verdict = verdict & rule
    return joined.select("doc", "m", "base_failed", verdict.alias("kept"))


def keep_good(docs: DataFrame, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The documents that pass the base rules and their group's cutoffs, columns unchanged."""
    measured = measure(docs)
    return judge(measured, cutoffs(measured, by), by).where("kept").select("doc.*")
