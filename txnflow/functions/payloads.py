"""Column functions for message payloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def json_payload(*cols: str | Column) -> Column:
    """The given columns as one JSON object in UTF-8 bytes, null fields kept as ``null``."""
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def json_text(*cols: str | Column) -> Column:
    """The given columns as one JSON object text, null fields kept as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
