"""Teacher payroll cost: prorated fixed salary, out-of-hours pay, salary split over branches.

Chain of a period's payroll:

1. pay rows in force at the period end, one per staff id, salary prorated to
   the period's working days (days that are not Sundays);
2. the roster grid in force at the period end, one per teacher name;
3. teaching hours of the period per teacher, class, shift, weekday, day part;
4. hours matched to the pay row (by staff id) and to the roster slot (by pay
   sheet name, shift, weekday): a slot 'out' is paid per hour at the day,
   evening or weekend rate, an assistant row at the assistant rate;
5. fixed salary split over branches by the 'in' hours taught there, and the
   central department's salaries split by fixed branch shares.

Every step is a DataFrame transformation; the facts are aggregated before
they meet the (small) pay sheet, roster and class tables.  Every stage carries
the period key ``pk`` (see ``plans.periods``), so a history of many periods
is one plan; for a single period the key is dropped from what is returned.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import (EVENING_LABEL, DAY_LABEL, WEEKEND_LABEL, day_part_of,
                                           shift_of, weekday, weekend_label, workdays, workdays_between)
from tallyspark.functions.numeric import round_half_even, sum_or_zero
from tallyspark.operators.grouping import group_strict
from tallyspark.operators.latest import row_hash
from tallyspark.operators.names import restrict
from tallyspark.operators.reshape import allocate_shares
from tallyspark.params import CENTRAL_SHARES, Period
from tallyspark.plans.paysheet import parse_sheet_date, roster_long, typed_pay_sheet
from tallyspark.plans.periods import PK, Periods
from tallyspark.sources.tables import Sources

PRORATED_COLUMNS = ("id_gg", "ho_va_ten", "working_status", "level", "tong_luong", "rate_day",
                    "rate_evening", "rate_weekend", "rate_assistant", "salary_prorated")
GRID_COLUMNS = ("id_gg", "ho_va_ten", "working_status", "weekday", "shift", "status", "day_part", "weekend")
# Spark takes the grid for as small as the rosters it is made from and would broadcast
# its 42 rows a name and period, which then fill the memory of every task.
GRID_JOIN = "merge"
HOURS_COLUMNS = ("staff_id", "fullname", "shift", "phanloai", "weekday", "day_part", "weekend", "lop_id",
                 "lop_cn", "hours")


def _pay_in_force(pay_typed: DataFrame, periods: Periods) -> DataFrame:
    """Per period: latest pay row per staff id with date_affected <= period end (ties: larger stt).

    Rows without a staff id form one group; afterwards nulls become 0 ('0' in
    text), so that group carries staff id 0.
    """
    latest = periods.latest_in_force(pay_typed, "id_gg", "date_affected", [F.col("stt").desc_nulls_last(), row_hash(pay_typed)])
    return latest.na.fill(0).na.fill("0")


def _prorated_columns(pay: DataFrame, salary: Column) -> DataFrame:
    return pay.select(
        PK, "id_gg", "ho_va_ten", F.col("che_do").alias("working_status"),
        F.col("bac_giao_vien").alias("level"), "tong_luong",
        F.col("ngay").alias("rate_day"), F.col("toi").alias("rate_evening"),
        F.col("cuoi_tuan").alias("rate_weekend"), F.col("tro_giang").alias("rate_assistant"),
        round_half_even(salary).alias("salary_prorated"))


def prorated_by_period(pay_typed: DataFrame, periods: Periods) -> DataFrame:
    """Fixed salary in force at each period end x W(start, end) / W(start's month).

    W counts days that are not Sundays.  A period spanning months still divides
    by the start month only, the centre's established payroll convention.
    """
    start = F.col("_p_start")
    salary = F.col("tong_luong") * workdays(start, F.col("_p_end")) \
        / workdays(F.trunc(start, "month"), F.last_day(start))
    return _prorated_columns(_pay_in_force(pay_typed, periods), salary)


def prorated_fixed_salary(pay_typed: DataFrame, period: Period) -> DataFrame:
    return prorated_by_period(pay_typed, Periods.of(period)).drop(PK)


def prorated_fixed_salary_by_month(pay_typed: DataFrame, period: Period) -> DataFrame:
    """As prorated_fixed_salary, each calendar month prorated by its own working days."""
    salary = None
    for part in period.months():
        whole = Period.month(part.start.year, part.start.month)
        term = F.col("tong_luong") * F.lit(float(workdays_between(part.start, part.end))) \
            / F.lit(float(workdays_between(whole.start, whole.end)))
        salary = term if salary is None else salary + term
    return _prorated_columns(_pay_in_force(pay_typed, Periods.of(period)), salary).drop(PK)


def grid_by_period(rosters: DataFrame, periods: Periods) -> DataFrame:
    """Roster grid in force at each period end: per name the latest roster row, as 42 slots.

    Names are compared as exact text, so two persons sharing a name share one
    grid.  Ties on the date go to the larger staff id, then any one row.
    """
    parsed = rosters.withColumn("date_affected", parse_sheet_date(F.col("date_affected")))
    latest = periods.latest_in_force(parsed, "ho_va_ten", "date_affected", [F.col("id_gg").desc_nulls_last(), row_hash(rosters)])
    return roster_long(latest, (PK,)).select(PK, *GRID_COLUMNS)


def overtime_grid(rosters: DataFrame, end) -> DataFrame:
    return grid_by_period(rosters, Periods.of(Period(end, end))).drop(PK)


def hours_by_period(attendance: DataFrame, staff: DataFrame, classes: DataFrame,
                    periods: Periods) -> DataFrame:
    """Teaching hours per period, teacher, class, shift, weekday, day part, weekend.

    The shift comes from the clock time of the check-in (the typed shift code
    is not reliable); a check-in before the first shift has none and counts
    nowhere.  Hours are summed per teacher id before the staff and class tables
    are joined, so the join sees one row per group, never raw check-ins.
    """
    ts = F.col("created_at")
    rows = attendance.select(
        periods.key(F.col("date_created")).alias(PK), "giaovien", "lop_id", "phanloai", "sogio",
        shift_of(ts).alias("shift"), weekday(ts).alias("weekday"),
        day_part_of(ts).alias("day_part"), weekend_label(weekday(ts)).alias("weekend"))
    # Rows outside every period have no key, which group_strict drops.
    keys = [PK, "giaovien", "shift", "phanloai", "weekday", "day_part", "weekend", "lop_id"]
    grouped = group_strict(rows, keys, sum_or_zero(F.col("sogio")).alias("hours"))
    people = staff.select(F.col("id").alias("giaovien"), "fullname").where(F.col("fullname").isNotNull())
    with_staff = grouped.join(people, "giaovien").withColumnRenamed("giaovien", "staff_id")
    with_class = with_staff.join(classes.select("lop_id", "lop_cn"), "lop_id")
    return with_class.select(PK, *HOURS_COLUMNS)


def attendance_hours(attendance: DataFrame, staff: DataFrame, classes: DataFrame,
                     period: Period) -> DataFrame:
    return hours_by_period(attendance, staff, classes, Periods.of(period)).drop(PK)


def pay_rule(weekend: Column, day_part: Column, status: Column, phanloai: Column, hours: Column,
             rate_day: Column, rate_evening: Column, rate_weekend: Column,
             rate_assistant: Column) -> Column:
    """First match: weekend 'out' -> weekend rate; evening 'out' -> evening rate;
    day 'out' -> day rate; assistant row -> assistant rate; else 0; times hours."""
    out = status == F.lit("out")
    return (F.when((weekend == F.lit(WEEKEND_LABEL)) & out, rate_weekend * hours)
            .when((day_part == F.lit(EVENING_LABEL)) & out, rate_evening * hours)
            .when((day_part == F.lit(DAY_LABEL)) & out, rate_day * hours)
            .when(phanloai == F.lit(0), rate_assistant * hours)
            .otherwise(F.lit(0.0)))


class Payroll:
    """The payroll chain of one period (or several, keyed by ``pk``); each stage built once.

    Properties without a leading underscore return report-shaped frames: for a
    single period without the key column, for several with it.
    """

    def __init__(self, src: Sources, period: "Period | Periods", strip_dots_everywhere: bool = True):
        self.src = src
        self.periods = Periods.of(period)
        self.period = self.periods.items[0] if self.periods.single else None
        self.strip_dots_everywhere = strip_dots_everywhere

    def pin(self) -> "Payroll":
        """Checkpoint the matched hours and their per-teacher reduction in the shared folder.

        For jobs that derive several results from one payroll: the chain runs
        once, and a lost executor re-reads the checkpoint instead of the chain.
        """
        self.__dict__["keyed_matched"] = self.keyed_matched.checkpoint(eager=True)
        self.__dict__["keyed_person_branch"] = self.keyed_person_branch.checkpoint(eager=True)
        return self

    def out(self, df: DataFrame) -> DataFrame:
        return df.drop(PK) if self.periods.single else df

    @cached_property
    def pay_typed(self) -> DataFrame:
        return typed_pay_sheet(self.src.pay_records, self.strip_dots_everywhere)[0]

    @cached_property
    def keyed_prorated(self) -> DataFrame:
        return prorated_by_period(self.pay_typed, self.periods)

    @cached_property
    def keyed_grid(self) -> DataFrame:
        return grid_by_period(self.src.rosters, self.periods)

    @cached_property
    def keyed_hours(self) -> DataFrame:
        return hours_by_period(self.src.during("attendance", self.periods.covering), self.src.staff, self.src.classes, self.periods)

    @property
    def prorated(self) -> DataFrame:
        return self.out(self.keyed_prorated)

    @property
    def grid(self) -> DataFrame:
        return self.out(self.keyed_grid)

    @property
    def hours(self) -> DataFrame:
        return self.out(self.keyed_hours)

    @cached_property
    def keyed_matched(self) -> DataFrame:
        """Hours joined to the pay row and roster slot, before any status filter.

        Columns: pk, id_gg, ho_va_ten, working_status, lop_cn, lop_id, shift,
        phanloai, weekday, day_part, weekend, hours, four rates,
        salary_prorated, status, pay.  Nulls become 0 ('0' in text; a class
        without a branch code lands in branch 0).

        Joined rows are unique by construction (hours are unique per their
        group key, the pay row per staff id, the slot per name, weekday and
        shift), so no further de-duplication pass is needed.
        """
        pay = self.keyed_prorated
        hours = self.keyed_hours.withColumnRenamed("staff_id", "id_gg").drop("fullname")
        joined = hours.join(pay, [PK, "id_gg"])
        slots = self.keyed_grid.select(PK, "id_gg", "ho_va_ten", "shift", "weekday", "day_part", "weekend",
                                       "status").hint(GRID_JOIN)
        joined = joined.join(slots, [PK, "id_gg", "ho_va_ten", "shift", "weekday", "day_part", "weekend"])
        filled = joined.na.fill(0).na.fill("0")
        return filled.select(
            PK, "id_gg", "ho_va_ten", "working_status", "lop_cn", "lop_id", "shift", "phanloai",
            "weekday", "day_part", "weekend", "hours", "rate_day", "rate_evening", "rate_weekend",
            "rate_assistant", "salary_prorated", "status",
            pay_rule(F.col("weekend"), F.col("day_part"), F.col("status"), F.col("phanloai"),
                     F.col("hours"), F.col("rate_day"), F.col("rate_evening"),
                     F.col("rate_weekend"), F.col("rate_assistant")).alias("pay"))

    @property
    def matched(self) -> DataFrame:
        return self.out(self.keyed_matched)

    @property
    def detail(self) -> DataFrame:
        """Paid out-of-hours rows: matched rows whose slot is 'out'."""
        return self.out(self.keyed_matched.where(F.col("status") == "out").select(
            PK, "id_gg", "ho_va_ten", "working_status", "lop_cn", "lop_id", "shift", "phanloai",
            "weekday", "day_part", "weekend", "hours", "rate_day", "rate_evening",
            "rate_weekend", "rate_assistant", "pay"))

    @cached_property
    def keyed_person_branch(self) -> DataFrame:
        """Matched rows reduced once per teacher and branch, with 'in' and 'out' parts side by side.

        Salary split, out-of-hours pay and the ratios all read this one frame.
        """
        is_in, is_out = F.col("status") == "in", F.col("status") == "out"
        return self.keyed_matched.groupBy(PK, "id_gg", "ho_va_ten", "working_status", "lop_cn",
                                          "salary_prorated").agg(
            F.count(F.when(is_in, 1)).alias("in_rows"),
            F.sum(F.when(is_in, F.col("hours"))).alias("in_hours"),
            F.count(F.when(is_out, 1)).alias("out_rows"),
            F.sum(F.when(is_out, F.col("hours"))).alias("out_hours"),
            F.sum(F.when(is_out, F.col("pay"))).alias("out_pay"))

    def overtime_pay_person(self) -> DataFrame:
        out = self.keyed_person_branch.where(F.col("out_rows") > 0)
        return self.out(out.groupBy(PK, "id_gg", "ho_va_ten", "working_status", "salary_prorated").agg(
            F.sum("out_hours").alias("hours"), F.sum("out_pay").alias("overtime_pay")))

    def overtime_pay_branch(self) -> DataFrame:
        return self.out(self.keyed_person_branch.where(F.col("out_rows") > 0).groupBy(PK, "lop_cn")
                        .agg(F.sum("out_pay").alias("overtime_pay")))

    def overtime_person_branch(self) -> DataFrame:
        """Out-of-hours pay per (id_gg, ho_va_ten, lop_cn)."""
        return self.out(self.keyed_person_branch.where(F.col("out_rows") > 0)
                        .groupBy(PK, "id_gg", "ho_va_ten", "lop_cn").agg(F.sum("out_pay").alias("overtime")))

    def _in_hours(self, by_id: bool) -> DataFrame:
        h = self.keyed_person_branch.where(F.col("in_rows") > 0).groupBy(
            PK, "id_gg", "ho_va_ten", "lop_cn", "salary_prorated").agg(F.sum("in_hours").alias("h"))
        pool = [PK, "id_gg"] if by_id else [PK, "ho_va_ten"]
        total = F.sum("h").over(Window.partitionBy(*pool))
        return h.withColumn("allocated", F.col("salary_prorated") * F.try_divide(F.col("h"), total))

    def shared_part(self, shared, column: str) -> DataFrame:
        """Central staff's prorated salary split over branches by the fixed shares (keyed)."""
        central = restrict(self.keyed_prorated, column, shared, keep=True)
        split = allocate_shares(central.select(PK, "id_gg", "ho_va_ten", "salary_prorated"),
                                "salary_prorated", CENTRAL_SHARES, "lop_cn", "allocated")
        return split.select(PK, F.lit("shared").alias("part"), "id_gg", "ho_va_ten", "lop_cn",
                            "allocated")

    def salary_allocation(self, exclude_names, shared_names) -> DataFrame:
        """Fixed salary split: by in-hours per branch (pooled per name), plus central staff.

        Persons named in ``exclude_names`` get no hour part; each pay row named
        in ``shared_names`` is split 26/26/18/30 % over branches 1, 2, 3, 5.
        """
        hours_part = restrict(self._in_hours(by_id=False), "ho_va_ten", exclude_names, keep=False) \
            .select(PK, F.lit("hours").alias("part"), "id_gg", "ho_va_ten", "lop_cn", "allocated")
        both = hours_part.unionByName(self.shared_part(shared_names, "ho_va_ten"))
        return self.out(both.withColumn("allocated", round_half_even(F.col("allocated"), 2)))

    def salary_allocation_by_id(self, central_ids) -> DataFrame:
        """Corrected split: in-hours pooled per staff id; one list of central staff ids."""
        hours_part = restrict(self._in_hours(by_id=True), "id_gg", central_ids, keep=False) \
            .select(PK, F.lit("hours").alias("part"), "id_gg", "ho_va_ten", "lop_cn", "allocated")
        both = hours_part.unionByName(self.shared_part(central_ids, "id_gg"))
        return self.out(both.withColumn("allocated", round_half_even(F.col("allocated"), 2)))

    def assistant_pay_person(self) -> DataFrame:
        rows = self.keyed_matched.where((F.col("phanloai") == 0) & (F.col("status") != "out"))
        return self.out(group_strict(rows, [PK, "id_gg", "ho_va_ten"],
                                     F.sum("hours").alias("assistant_hours"),
                                     F.sum(F.col("rate_assistant") * F.col("hours")).alias("assistant_pay")))

    def roster_vs_actual_out_hours(self) -> DataFrame:
        slots = self.keyed_grid.where(F.col("id_gg").isNotNull()).groupBy(PK, "id_gg", "ho_va_ten").agg(
            F.count(F.when(F.col("status") == "out", 1)).alias("out_slots"),
            F.count(F.when(F.col("status") == "in", 1)).alias("in_slots"))
        taught = self.keyed_person_branch.groupBy(PK, "id_gg", "ho_va_ten").agg(
            F.sum("out_hours").alias("taught_out_hours"), F.sum("in_hours").alias("taught_in_hours"))
        both = slots.join(taught, [PK, "id_gg", "ho_va_ten"], "left")
        return self.out(both.select(PK, "id_gg", "ho_va_ten", "out_slots", "in_slots",
                                    F.coalesce("taught_out_hours", F.lit(0.0)).alias("taught_out_hours"),
                                    F.coalesce("taught_in_hours", F.lit(0.0)).alias("taught_in_hours")))

    def unpaid_attendance_hours(self) -> DataFrame:
        """Attendance hours of the period by the first reason the payroll misses them."""
        src = self.src
        ts = F.col("created_at")
        rows = src.during("attendance", self.periods.covering).select(
            self.periods.key(F.col("date_created")).alias(PK), "giaovien", "lop_id", "sogio",
            shift_of(ts).alias("shift"), weekday(ts).alias("weekday")).where(F.col(PK).isNotNull())
        known_staff = src.staff.select(F.col("id").alias("giaovien"), F.lit(True).alias("_staff")) \
            .dropDuplicates(["giaovien"])
        known_class = src.classes.select("lop_id", F.lit(True).alias("_class")).dropDuplicates(["lop_id"])
        pay = self.keyed_prorated.select(PK, F.col("id_gg").alias("giaovien"), "ho_va_ten") \
            .dropDuplicates([PK, "giaovien"])
        slots = self.keyed_grid.select(PK, F.col("id_gg").alias("giaovien"), "ho_va_ten", "shift", "weekday",
                                       F.lit(True).alias("_slot"), "status").hint(GRID_JOIN)
        # Rows are pre-aggregated per distinct key before the lookups.
        keyed = rows.groupBy(PK, "giaovien", "lop_id", "shift", "weekday").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("sogio").alias("hours"))
        looked = keyed.join(known_staff, "giaovien", "left").join(known_class, "lop_id", "left") \
            .join(pay, [PK, "giaovien"], "left") \
            .join(slots, [PK, "giaovien", "ho_va_ten", "shift", "weekday"], "left")
        reason = (F.when(F.col("_staff").isNull(), F.lit("unknown_teacher"))
                  .when(F.col("_class").isNull(), F.lit("unknown_class"))
                  .when(F.col("shift").isNull(), F.lit("no_shift"))
                  .when(F.col("ho_va_ten").isNull(), F.lit("no_pay_record"))
                  .when(F.col("_slot").isNull(), F.lit("no_roster_slot"))
                  .when(F.col("status").isNull(), F.lit("blank_slot"))
                  .otherwise(F.lit("reached")))
        return self.out(looked.groupBy(PK, reason.alias("reason")).agg(
            F.sum("rows").alias("rows"), sum_or_zero(F.col("hours")).alias("hours")))


def central_staff_names(src: Sources) -> DataFrame:
    """Names of central staff: staff rows without a home branch."""
    return src.staff.where(F.col("dept").isNull()).select(F.col("fullname").alias("name"))


def central_staff_ids(src: Sources) -> DataFrame:
    return src.staff.where(F.col("dept").isNull()).select(F.col("id").alias("id"))
