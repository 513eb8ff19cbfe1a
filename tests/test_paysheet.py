import datetime as dt

from tallyspark.plans.paysheet import roster_long, typed_pay_sheet
from tallyspark.plans.payroll import overtime_grid, prorated_fixed_salary, prorated_fixed_salary_by_month
from tallyspark.params import Period
from tallyspark.sources.schemas import PAY_RECORDS, ROSTER_CELLS, ROSTERS

# Pay sheet rows below are made up for the test (invented names, codes and amounts).
ROWS = [
    ("1", "GV1", "Anh B.", 1, "Fulltime", "B1", "2024-01-10", "10.000.000", "", "500.000", "10.500.000",
     100.0, 120.0, 130.0, 50.0, "1.000", "1", "21.5"),
    ("2", "GV1", "Anh B.", 1, "Fulltime", "B2", "2024-03-01", "11000000", "0", "0", "11000000",
     110.0, 130.0, 140.0, 60.0, "", "0", "22"),
    ("3", "", "Placeholder", None, "Partime", None, "2024-01-01", "1", "1", "1", "3",
     None, None, None, None, "", "", ""),
    ("4", "GV2", "Chi D", 2, "Partime", None, "2024-13-40", "1.000", "", "", "1.000",
     1.0, 1.0, 1.0, 1.0, "", "", ""),
    ("5", "GV3", "Em F", None, "Ngoài giờ", "C1", "2024-02-02", "x", "", "", "0",
     1.0, 1.0, 1.0, 1.0, "", "", ""),
    ("6", "GV4", "Gia H", 4, "Partime", "C2", "2024-02-02", "2.000.000", "", "", "2.000.000",
     None, 20.0, 30.0, 10.0, "", "", ""),
]


def test_dots_removed_everywhere_and_bad_rows_quarantined(spark):
    raw = spark.createDataFrame(ROWS, PAY_RECORDS)
    typed, quarantine = typed_pay_sheet(raw)
    got = {r.stt: r for r in typed.collect()}
    assert sorted(got) == [1, 2, 6]
    assert got[1].ho_va_ten == "Anh B"
    assert got[1].tong_luong == 10500000.0 and got[1].tham_nien is None
    assert got[1].tong_ngay_cong_thuc_te == 215.0
    assert got[1].date_affected == dt.date(2024, 1, 10)
    bad = {r.stt: r.failed_cells for r in quarantine.collect()}
    assert bad == {"4": ["date_affected"], "5": ["luong_hop_dong"]}


def test_numeric_only_keeps_dots_outside_money(spark):
    typed, _ = typed_pay_sheet(spark.createDataFrame(ROWS, PAY_RECORDS), strip_dots_everywhere=False)
    row = {r.stt: r for r in typed.collect()}[1]
    assert row.ho_va_ten == "Anh B." and row.tong_ngay_cong_thuc_te == 21.5 and row.bhxh == 1000.0


def test_prorated_salary_uses_start_month_and_fills_nulls(spark):
    typed, _ = typed_pay_sheet(spark.createDataFrame(ROWS, PAY_RECORDS))
    period = Period(dt.date(2024, 2, 1), dt.date(2024, 3, 31))
    got = {r.id_gg: r for r in prorated_fixed_salary(typed, period).collect()}
    # Row 2 is in force at 2024-03-31; February 2024 has 25 working days, the period 51.
    assert got[1].salary_prorated == round(11000000 * 51 / 25)
    assert got[4].rate_day == 0.0 and got[4].level == "C2"
    by_month = {r.id_gg: r for r in prorated_fixed_salary_by_month(typed, period).collect()}
    assert by_month[1].salary_prorated == 22000000.0
    one = Period(dt.date(2024, 3, 4), dt.date(2024, 3, 20))
    a = {r.id_gg: r.salary_prorated for r in prorated_fixed_salary(typed, one).collect()}
    b = {r.id_gg: r.salary_prorated for r in prorated_fixed_salary_by_month(typed, one).collect()}
    assert a == b


def _roster(pid, name, date, fill):
    cells = {c: fill(c) for c in ROSTER_CELLS}
    return (pid, name, "Partime", date, *[cells[c] for c in ROSTER_CELLS])


def test_roster_grid_status_and_latest_row_per_name(spark):
    rows = [_roster(1, "Anh", "2024-01-01", lambda c: "a"),
            _roster(1, "Anh", "2024-02-01", lambda c: "0" if c.endswith("1") else " a"),
            _roster(2, "Anh", "2024-02-01", lambda c: "A"),
            _roster(3, "Binh", "2024-06-01", lambda c: "a")]
    df = spark.createDataFrame(rows, ROSTERS)
    long = roster_long(df).collect()
    assert len(long) == 4 * 42
    grid = overtime_grid(df, dt.date(2024, 3, 1)).collect()
    assert {r.id_gg for r in grid} == {2} and len(grid) == 42
    assert {r.status for r in grid} == {None}
    first = [r for r in roster_long(df.limit(1)).collect() if r.weekday == 6 and r.shift == 6][0]
    assert (first.status, first.day_part, first.weekend) == ("out", "Tối", "weekend")
