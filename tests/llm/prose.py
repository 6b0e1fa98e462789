"""Text generators for the tests. All text, including the insults and corrupt text, is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi tu re sa no pi ve da ku le".split(),
    "bb": "sch ein ung ver ach ü lich ge heit pf tz ö".split(),
    "cc": "да ло ми ту ре са но пи ве ж ку ль".split(),
}

# Null, empty, blank, no letters, unusual whitespace, non-BMP characters, and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 3",
    "a\xa0b\x0bc\x00d\r\n",
    "🍲 é 豆腐",
    "long word " * 30_000,
]


def make_sentence(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession, texts: dict[int, str | None] | list[str | None]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id long, text string")


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Assign IDs to the texts in random order, including negative IDs and IDs beyond 32 bits."""
    ids = (number * 10**9 for number in range(-5, len(texts) - 5))
    return dict(zip(ids, rng.sample(texts, len(texts))))
