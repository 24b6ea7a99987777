"""Fragments shared by the DuckDB reference queries that document exact results."""

from __future__ import annotations


def duck_tokens(col: str = "line") -> str:
    """The line tokenizer in DuckDB: drop trailing spaces, cut at single spaces."""
    return (f"CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, ' '), ' ') END")


def duck_hour(ts: str) -> str:
    """Start of the UTC hour of ``ts`` as a time-zone-aware timestamp."""
    return f"to_timestamp((floor(epoch_us({ts}) / 3600000000) * 3600)::DOUBLE)"
