"""Small document tables for the tests of this folder. All texts, names and secrets are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _words string, items string, key string"

#: Null, empty and blank texts, a repeated row, a null id, line ends of every kind.
ODD_TEXTS = [
    (900, None), (901, ""), (902, " \t\n \x0b"), (903, "one"), (903, "one"), (904, "one two"), (None, "no id here"), (None, None),
    (905, "\n\n"), (906, "é É ß"), (907, "tab\tand\x0cfeed\r\nline"),
]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Reproducible nonsense; the same seed gives the same text."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts):
    """Documents with further columns whose names the operators also use inside."""
    rows = [(doc_id, text, "en", None, 1, "x", "y", "z") for doc_id, text in texts]
    return spark.createDataFrame(rows, DOCS)
