"""Rows named by their id and their content, so that results find back to the row they came from.

Ids may be null, or repeat with another text. A result that is joined back by
its id alone would then meet the wrong text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_key(*columns: str) -> Column:
    """A hash of what a row holds besides its id."""
    return F.xxhash64(*columns)


def same_row(docs: DataFrame, results: DataFrame, *columns: str) -> Column:
    """Whether a row of ``docs`` has the ``_id`` and the ``_key`` of ``results``; null ids equal each other."""
    key = F.xxhash64(*[docs[c] for c in columns])
    return docs["doc_id"].cast("long").eqNullSafe(results["_id"]) & (key == results["_key"])
