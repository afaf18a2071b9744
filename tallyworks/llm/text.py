"""Column expressions and batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Runs of ASCII white space: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"

_ROW_KEY = "_row_text_key"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, separators: str = SPACES) -> Column:
    """The non-empty pieces of ``text`` between runs of separators; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with columns that later steps read many times.

    The optimizer may copy the expression of a plain column into every place that
    reads it, a function applied to each array element included, and so compute it
    once per element.  A column that comes out of a generator is computed once; this
    generator gives one row for each row.
    """
    return rows.select("*", F.inline_outer(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def row_key(text: Column) -> Column:
    """Tells apart the texts of rows that share a document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``found`` (doc_id, text_key, ...) back to the rows it came from.

    Ids match null-safely, and the text key keeps rows apart that share an id.
    No other column of ``found`` may carry the name of a column of ``docs``.
    """
    right = found.withColumnsRenamed({"doc_id": "_found_id", "text_key": "_found_key"})
    joined = docs.withColumn(_ROW_KEY, row_key(F.col("text"))).join(
        right, F.col("doc_id").eqNullSafe(F.col("_found_id")) & (F.col(_ROW_KEY) == F.col("_found_key")), how
    )
    return joined.drop(_ROW_KEY, "_found_id", "_found_key")


def text_slices(texts: pd.Series, max_chars: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in order, nulls as empty, in lists of about ``max_chars``
    characters, so that per-word arrays stay small whatever the batch holds."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        held.append(text)
        size += len(text)
        if size >= max_chars:
            yield held
            held, size = [], 0
    if held:
        yield held
