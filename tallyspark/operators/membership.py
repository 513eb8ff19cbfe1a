"""A filter of keys with a fixed size, for leaving most rows out before a large join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

CELLS = 1 << 17  # of 64 bits each: at most a few megabytes


def _cell_and_bit(key: Column | str, cells: int) -> tuple[Column, Column]:
    digest = F.xxhash64(key)
    return F.pmod(digest, F.lit(cells)), F.shiftrightunsigned(digest, 58).cast("int")


def possible_members(rows: DataFrame, key: str, members: DataFrame, member_key: str, cells: int = CELLS) -> DataFrame:
    """The ``rows`` whose ``key`` may stand among the keys of ``members``: all that do, and a few others.

    Every member sets one of ``cells`` * 64 bits, so what is broadcast never
    grows with the data.  With more members than bits most rows stay; a join
    on the key itself has to follow in any case.  Both keys need one type;
    null counts as a key of its own.
    """
    cell, bit = _cell_and_bit(member_key, cells)
    one = F.lit(1).cast("long")
    marks = (members.select(cell.alias("_cell"), F.call_function("shiftleft", one, bit).alias("_mark"))
             .groupBy("_cell").agg(F.bit_or("_mark").alias("_marks")))
    cell, bit = _cell_and_bit(key, cells)
    return rows.join(F.broadcast(marks), (F.col("_cell") == cell)
                     & (F.call_function("shiftright", "_marks", bit).bitwiseAND(one) == one), "left_semi")
