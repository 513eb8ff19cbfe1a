"""Typed pay records from the hand-kept pay sheet, and the long roster grid.

The pay sheet arrives as text typed by hand: money with dots between groups of
three digits, dates as YYYY-MM-DD, day counts sometimes with a decimal point.
Rows that fail a cast go to a quarantine output instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.calendar import day_part_of_shift, weekend_label
from tallyspark.operators.reshape import unpivot_cells
from tallyspark.sources.schemas import ROSTER_SHIFTS, ROSTER_WEEKDAY_CODES

# Cells that hold money; dots in them separate thousands.
MONEY_CELLS = ("luong_hop_dong", "tham_nien", "chuc_danh", "tong_luong", "bhxh")
# Text cells cast to double.
NUMBER_CELLS = MONEY_CELLS + ("tong_ngay_nghi_phep", "tong_ngay_cong_thuc_te")

PAY_COLUMNS = ("stt", "ma_giao_vien", "ho_va_ten", "id_gg", "che_do", "bac_giao_vien",
               "date_affected", "luong_hop_dong", "tham_nien", "chuc_danh", "tong_luong",
               "ngay", "toi", "cuoi_tuan", "tro_giang", "bhxh", "tong_ngay_nghi_phep",
               "tong_ngay_cong_thuc_te")


# A cast alone would also read type suffixes ('12d') and words ('NaN').
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_sheet_date(c: Column) -> Column:
    """A YYYY-MM-DD cell as a date; null when it does not parse."""
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def _cleaned(raw: DataFrame, strip_dots_everywhere: bool) -> DataFrame:
    kept = raw.where(F.col("ma_giao_vien").isNotNull() & (F.col("ma_giao_vien") != ""))
    text_cols = [name for name, kind in kept.dtypes if kind == "string"]
    strip = set(text_cols) if strip_dots_everywhere else set(MONEY_CELLS)
    cols = []
    for name in kept.columns:
        c = F.col(name)
        if name in text_cols:
            if name in strip:
                c = F.regexp_replace(c, r"\.", "")
            c = F.nullif(c, F.lit(""))
        cols.append(c.alias(name))
    return kept.select(*cols)


def typed_pay_sheet(raw: DataFrame, strip_dots_everywhere: bool = True) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows) of the pay sheet.

    Placeholder rows (empty teacher code) are dropped.  ``strip_dots_everywhere``
    removes every '.' from every text cell, names and decimal day counts
    included, the centre's established pay-sheet reading ('21.5' reads as 215); with
    False only money cells lose their dots.  A non-empty cell that fails its
    cast sends the row to quarantine, with the names of the failing cells.
    """
    clean = _cleaned(raw, strip_dots_everywhere)
    casts = {"stt": F.col("stt").try_cast("int"),
             "date_affected": parse_sheet_date(F.col("date_affected"))}
    for name in NUMBER_CELLS:
        casts[name] = F.when(F.col(name).rlike(NUMBER), F.col(name).try_cast("double"))
    failed = F.filter(F.array(*[F.when(F.col(n).isNotNull() & casts[n].isNull(), F.lit(n))
                                for n in casts]), lambda x: x.isNotNull())
    staged = clean.withColumn("_failed", failed)
    typed = staged.where(F.size("_failed") == 0).select(
        *[(casts[n] if n in casts else F.col(n)).alias(n) for n in PAY_COLUMNS])
    quarantine = staged.where(F.size("_failed") > 0) \
        .select(*PAY_COLUMNS, F.col("_failed").alias("failed_cells"))
    return typed, quarantine


def roster_long(rosters: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each roster row as 42 rows, one per weekday (0 Monday .. 6 Sunday) and shift 1..6.

    status is 'in' for a cell '0' (inside contracted hours), 'out' for 'a'
    (paid per hour), otherwise null; case and spaces count.
    """
    cells = [(f"t{d}_ca{s}", {"weekday": d - 2, "shift": s})
             for d in ROSTER_WEEKDAY_CODES for s in ROSTER_SHIFTS]
    keep = [c for c in ("id_gg", "ho_va_ten", "working_status", "date_affected") if c in rosters.columns]
    long = unpivot_cells(rosters, [*extra, *keep], cells, "cell")
    return long.select(
        *extra, "id_gg", "ho_va_ten", "working_status", "date_affected", "weekday", "shift",
        F.when(F.col("cell") == "0", F.lit("in")).when(F.col("cell") == "a", F.lit("out"))
        .alias("status"),
        day_part_of_shift(F.col("shift")).alias("day_part"),
        weekend_label(F.col("weekday")).alias("weekend"))


def roster_grid_rows(rosters: DataFrame) -> DataFrame:
    """Every roster row, all effective dates, as long grid rows with a parsed date."""
    return roster_long(rosters.withColumn("date_affected", parse_sheet_date(F.col("date_affected"))))
