"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The person record as the source system exports it, in export order.
PERSON_COLUMNS = ["id", "firstName", "middleName", "lastName", "gender",
                  "birthDate", "ssn", "salary"]

# Change types of a change feed, in the order a tie within one version is
# broken: an insert is applied first, a delete last.
CHANGE_TYPE_ORDER = ["insert", "update_preimage", "update_postimage", "delete"]


def change_type_rank(col: str | Column = "_change_type") -> Column:
    """Position of a change type in CHANGE_TYPE_ORDER (unknown types rank 0)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(0)
    for pos, name in enumerate(CHANGE_TYPE_ORDER, start=1):
        expr = F.when(c == name, F.lit(pos)).otherwise(expr)
    return expr


def email_domain(col: str | Column) -> Column:
    """Text after the last '@'; the whole value without '@'; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "@", -1)


def ssn_digits(col: str | Column) -> Column:
    """Social security number with dashes and spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[- ]", "")


def gender_label(col: str | Column) -> Column:
    """'male' for exactly 'M', 'female' for exactly 'F', else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "M", "male").when(c == "F", "female")


def folder_month_start(col: str | Column) -> Column:
    """First instant of the month a ``YYYY/MM`` folder names, as TIMESTAMP_NTZ."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_timestamp_ntz(F.concat(c, F.lit("/01")), F.lit("yyyy/MM/dd"))


def next_month_folder(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    start = F.to_date(F.concat(c, F.lit("/01")), "yyyy/MM/dd")
    return F.date_format(F.add_months(start, 1), "yyyy/MM")


def file_name(path: str | Column) -> Column:
    """Last path segment."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def is_data_file(path: str | Column) -> Column:
    """A Parquet data file: name ends '.parquet' and is not hidden ('_' or '.')."""
    name = file_name(path)
    return (name.endswith(".parquet") & ~name.startswith("_")
            & ~name.startswith("."))


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from text or a naive datetime (UTC wall clock)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def utc_wall_clock(col: str | Column) -> Column:
    """An instant (TIMESTAMP, such as a file modification time) as its UTC
    wall clock (TIMESTAMP_NTZ), whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def rows_differ(left: str, right: str, columns: list[str]) -> Column:
    """True when any column differs between two aliases, NULL equal to NULL."""
    cond = F.lit(False)
    for name in columns:
        cond = cond | ~F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return cond
