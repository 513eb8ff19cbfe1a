"""Fixed schemas of the ten source tables.

Exports are read with these schemas instead of inferring them, so that an
empty export still has its columns and a changed type fails loudly.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind(), True) for name, kind in fields])


STAFF = _schema(("id", LongType), ("fullname", StringType), ("dept", IntegerType),
                ("created_at", TimestampNTZType))

CLASSES = _schema(("lop_id", LongType), ("lop_name", StringType), ("lop_cn", IntegerType),
                  ("lop_status", IntegerType), ("created_at", TimestampNTZType),
                  ("deleted_at", TimestampNTZType))

STUDENTS = _schema(("hv_id", LongType), ("hv_fullname", StringType),
                   ("created_at", TimestampNTZType), ("deleted_at", TimestampNTZType))

CONTRACTS = _schema(("ketoan_id", LongType), ("hv_id", LongType), ("kh_id", LongType),
                    ("ketoan_coso", IntegerType), ("ketoan_active", IntegerType),
                    ("ketoan_details", StringType), ("ketoan_sogio", DoubleType),
                    ("ketoan_price", DoubleType), ("ketoan_tientrengio", DoubleType),
                    ("remaining_time", DoubleType), ("date_end", TimestampNTZType),
                    ("created_at", TimestampNTZType), ("updated_at", TimestampNTZType),
                    ("deleted_at", TimestampNTZType))

CLASS_SCHEDULES = _schema(("id", LongType), ("lop_id", LongType), ("teacher_id", LongType),
                          ("weekday", IntegerType), ("cahoc", IntegerType),
                          ("created_at", TimestampNTZType))

ATTENDANCE = _schema(("id", LongType), ("giaovien", LongType), ("lop_id", LongType),
                     ("sogio", DoubleType), ("cahoc", IntegerType), ("phanloai", IntegerType),
                     ("date_created", TimestampNTZType), ("created_at", TimestampNTZType),
                     ("created_by", LongType), ("updated_by", LongType),
                     ("updated_at", TimestampNTZType))

LESSON_DETAILS = _schema(("id", LongType), ("ketoan_id", LongType), ("lop_id", LongType),
                         ("gv_id", LongType), ("date_created", TimestampNTZType),
                         ("giohoc", DoubleType), ("price", DoubleType),
                         ("created_at", TimestampNTZType), ("updated_at", TimestampNTZType))

STUDENT_STATUSES = _schema(("id", LongType), ("ketoan_id", LongType), ("lop_id", LongType),
                           ("status", IntegerType), ("note", StringType), ("is_price", DoubleType),
                           ("created_at", TimestampNTZType))

# The pay sheet arrives as typed text: every cell is text except the staff id and
# the four hourly rates.
PAY_RECORDS = _schema(("stt", StringType), ("ma_giao_vien", StringType), ("ho_va_ten", StringType),
                      ("id_gg", LongType), ("che_do", StringType), ("bac_giao_vien", StringType),
                      ("date_affected", StringType), ("luong_hop_dong", StringType),
                      ("tham_nien", StringType), ("chuc_danh", StringType),
                      ("tong_luong", StringType), ("ngay", DoubleType), ("toi", DoubleType),
                      ("cuoi_tuan", DoubleType), ("tro_giang", DoubleType), ("bhxh", StringType),
                      ("tong_ngay_nghi_phep", StringType), ("tong_ngay_cong_thuc_te", StringType))

# Roster grid cells are named t{d}_ca{s}: weekday d = 2 (Monday) .. 8 (Sunday), shift s = 1..6.
ROSTER_WEEKDAY_CODES = range(2, 9)
ROSTER_SHIFTS = range(1, 7)
ROSTER_CELLS = [f"t{d}_ca{s}" for d in ROSTER_WEEKDAY_CODES for s in ROSTER_SHIFTS]
ROSTERS = _schema(("id_gg", LongType), ("ho_va_ten", StringType), ("working_status", StringType),
                  ("date_affected", StringType), *[(c, StringType) for c in ROSTER_CELLS])

SCHEMAS = {
    "staff": STAFF,
    "classes": CLASSES,
    "students": STUDENTS,
    "contracts": CONTRACTS,
    "class_schedules": CLASS_SCHEDULES,
    "attendance": ATTENDANCE,
    "lesson_details": LESSON_DETAILS,
    "student_statuses": STUDENT_STATUSES,
    "pay_records": PAY_RECORDS,
    "rosters": ROSTERS,
}

# The eight database exports, their id column, and the version column where rows are versioned.
DATABASE_TABLES = {
    "staff": ("id", None),
    "classes": ("lop_id", None),
    "students": ("hv_id", None),
    "contracts": ("ketoan_id", "updated_at"),
    "class_schedules": ("id", None),
    "attendance": ("id", "updated_at"),
    "lesson_details": ("id", "updated_at"),
    "student_statuses": ("id", None),
}

# Fact tables whose refreshed rows are stored by the month of ``date_created``.
MONTHLY_TABLES = ("attendance", "lesson_details")
