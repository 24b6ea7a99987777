"""Helpers of several operators: cutting texts into runs of letters and pairing up blocks of a group."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a text that are cut into runs at once.
PORTION = 4_000_000


def runs(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The runs of a text in portions; ``table`` maps its bytes, those that are part of no run to a blank."""
    text, start = text.translate(table), 0
    while start < len(text):
        end = text.find(b" ", start + PORTION)
        yield text[start:end if end >= 0 else len(text)].split()
        start = end if end >= 0 else len(text)


def block_pairs(own: Column, blocks: Column) -> Column:
    """The pairs (low, high) of blocks that block ``own`` of ``blocks`` belongs to, that with itself included.

    Rows dealt by these pairs meet every other row of their group in exactly one pair of different
    blocks or in their own block, so no task needs a whole group.
    """
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    return F.transform(every, lambda other: F.struct(F.least(other, own).alias("low"), F.greatest(other, own).alias("high")))


def out_of_the_way(docs: DataFrame, *names: str) -> dict[str, str]:
    """New names for the columns of ``docs`` that are called like one of ``names``, which an operator needs itself."""
    longest = max(map(len, docs.columns), default=0)
    return {column: column + "_" * longest for column in docs.columns if column.lower() in names}
