"""Small invented tables with odd rows: nulls, blanks, repeats and clashing column names."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, row long, fingerprint string"


def prose(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilmnorstuv", k=rng.randint(2, 8))) for _ in range(n_words)]
    return " ".join(words[: n_words // 2]) + ".\nAnd " + " ".join(words[n_words // 2 :]) + "."


def documents(spark, texts: list[tuple[int | None, str | None]]):
    """Documents whose extra columns are named like columns the operators use inside."""
    return spark.createDataFrame([(i, text, 7, "x") for i, text in texts], SCHEMA)


ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t "), (None, prose(1)), (4, prose(2)), (4, prose(2)), (5, "é" * 3000)]
