"""Synthetic text generators and brute-force reference implementations for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ren tu sa bel dor ni fa gru ept".split()
COMMON_WORDS = "the a is of and to in".split()

# Synthetic edge cases: null or empty text, no words, no letters, unusual whitespace and casing, non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !!",
    "ÉCOLE\xa0İstanbul ΟΔΟΣ\x1cß",
    "😀 𝒳𝒳 a\x00b",
    "Two Words",
]


def generate_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    return " ".join(
        rng.choice(COMMON_WORDS) if rng.random() < 0.3 else generate_word()
        for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def collect_by_key(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def split_ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
