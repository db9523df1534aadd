"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.runtime.frames import create_small_dataframe

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator:
    """Generate synthetic text with a Zipf-like word frequency distribution."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ren tu sha ve nod", size: int = 500
    ):
        self.random = random.Random(seed)
        self._words = [
            "".join(parts) for parts in product(syllables.split(), repeat=3)
        ][:size]
        self._weights = [1 / rank for rank in range(3, len(self._words) + 3)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        """Replace up to `n_edits` randomly chosen words with out-of-vocabulary words."""
        words = text.split()
        for position in self.random.sample(range(len(words)), min(n_edits, len(words))):
            words[position] = f"new{self.random.randrange(10**6)}"
        return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))
