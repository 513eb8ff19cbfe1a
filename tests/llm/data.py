"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id long, name string"


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, ties, repeated rows; the last two columns clash with internal names."""
    long_text = " ".join(f"w{i % 997}" for i in range(30_000))
    rows = [
        (1, None, "en", "a", None, 1, "x"), (2, "", None, None, 0, 1, "x"), (3, " \n\t ", "en", "a", 4, 2, None),
        (None, "a row without an id", "en", "b", 19, None, None), (None, None, None, None, None, None, None),
        (5, "same text twice", "en", "b", 15, 1, "x"), (5, "same text twice", "en", "b", 15, 1, "x"),
        (6, "same  text\ntwice", "en", None, 16, 1, "y"), (7, "É ü ß 日本語 \U0001f600", "de", "c", 10, 1, "y"),
        (8, long_text, "en", "a", len(long_text), 1, "x"),
    ]
    return rows


def prose(seed: int, docs: int, words: int = 120) -> list[tuple]:
    """Random documents that share passages and have exact and near copies."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ba", "do", "ke", "li", "mu") for b in ("ra", "so", "ti", "nu", "pe", "")]
    passage = [rng.choice(vocabulary) for _ in range(50)]
    rows = []
    for i in range(docs):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(1, words))]
        if i % 5 == 1:
            at = rng.randrange(len(text))
            text[at:at] = passage[rng.randrange(10):]
        if i % 7 == 2:
            text = rows[-1][1].split()
        if i % 7 == 3:
            text = rows[-1][1].split()
            text[rng.randrange(len(text))] = "changed"
        joined = "".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in text)
        rows.append((i + 100, joined, rng.choice(["en", "de"]), f"s{rng.randrange(4)}", len(joined), i, "n"))
    return rows
