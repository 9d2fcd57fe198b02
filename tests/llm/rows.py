"""Small tables that the corpus tests share; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "abcdefghijklmnopqrstuvwxyzéß"


def prose(seed: int, words: int) -> str:
    """Random sentences without repeated content."""
    dice = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(dice.choices(LETTERS, k=dice.randint(2, 9)))
        out.append(word + (". " if i % 9 == 8 else " "))
    return "".join(out).strip()


ODD_TEXTS = [None, "", " ", "\n\n", "one", "one two", "\ttab\x0bfeed ", "x  y", " lead", "trail ", "é́ ÀÉ ß İ Σ",
             "a<|endoftext|>b", "don't we'll 'tis", "😀 中文 12345", "w" * 9000, "no break here " * 3000,
             "\x00 \x1c nul", "same same same same"]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0, lang: str | None = "en",
              source: str | None = "s") -> DataFrame:
    rows = [(first_id + i, t, lang, source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, NULLs in every column, a repeated row, and columns whose names operators also use."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "s", None)
            for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[5], (None, "no key at all", "en", "s", 3), (None, None, None, None, None)]
    return spark.createDataFrame([r + (7, "x") for r in rows], SCHEMA + ", n_words int, hash string")


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
