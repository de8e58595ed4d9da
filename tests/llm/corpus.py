"""Test texts and DataFrames. All texts, personal data and keys here are synthetic."""

from __future__ import annotations

import re
from random import Random

from keyloom.operators.frames import create_small_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vü wi xo yu zan ber cin dol".split()
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Column names that operators use or create internally, but that may also appear in an input.
COLLIDING_COLUMNS = (
    "kept",
    "score",
    "spans",
    "ids",
    "size",
    "host",
    "key",
    "count",
    "identity",
    "a.b",
)


def prose(seed: int, words: int) -> str:
    rng = Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ", ", ".\n"]) for word in random_words
    ).strip()


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and long texts, duplicate rows and keys, and unusual characters."""
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "ONE",
        "a\0b \x1c c\x0bd\u00a0e\u2028f",
        "É é İ ß 漢字 😀😀 😀\r\nÉ é",
        prose(1, 40_000),
        "x" * 70_000,
    ]
    duplicate_text = prose(2, 60)
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 2,
        (first_id + 20, prose(3, 60)),
        (None, prose(4, 60)),
        (None, duplicate_text),
        (None, None),
    ]


def make_df(spark, rows, schema: str = "doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = [
        f"'unused' AS `{name}`"
        for name in COLLIDING_COLUMNS
        if f"{name} " not in schema
    ]
    return (
        create_small_df(spark, rows, schema)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )
