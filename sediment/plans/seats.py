"""Jobs over seat_status: number series, gaps, runs, scalar subqueries and a
hash-by-remainder layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators import layout
from sediment.operators import series
from sediment.operators.subqueries import below_scalar
from sediment.session import scratch_root
from sediment.sources.tables import read_table


def seats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seat_status")


def missing_seat_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers from 1 to the highest seat id that are not seat ids."""
    return series.missing_numbers(seats(spark, data_dir), "seat_id", out="seat_no")


MISSING_SEAT_NUMBERS_SQL = """
SELECT n AS seat_no
FROM range(1, greatest(coalesce((SELECT max(seat_id) FROM seat_status), 1), 1) + 1) r(n)
WHERE n NOT IN (SELECT seat_id FROM seat_status)
"""


def seat_number_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers 1..max(seat_id) with whether a seat has that id."""
    return series.series_with_presence(seats(spark, data_dir), "seat_id", out="n",
                                       flag="is_seat")


SEAT_NUMBER_SERIES_SQL = """
SELECT n, n IN (SELECT seat_id FROM seat_status) AS is_seat
FROM range(1, greatest(coalesce((SELECT max(seat_id) FROM seat_status), 1), 1) + 1) r(n)
"""


def taken_seats_below_last_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taken seats numbered below the highest free seat (a one-value subquery)."""
    rows = seats(spark, data_dir)
    return below_scalar(rows.where(F.col("status") == 1), "seat_id",
                        rows.where(F.col("status") == 0), F.max("seat_id")) \
        .select("seat_id", "section")


TAKEN_SEATS_BELOW_LAST_FREE_SQL = """
SELECT seat_id, section FROM seat_status
WHERE status = 1 AND seat_id < (SELECT max(seat_id) FROM seat_status WHERE status = 0)
"""


def free_seat_runs(spark: SparkSession, data_dir: str, min_length: int = 2) -> DataFrame:
    """Free seats in runs of at least two consecutively numbered free seats."""
    free = seats(spark, data_dir).where(F.col("status") == 0).select("seat_id")
    return series.consecutive_runs(free, "seat_id", min_length)


FREE_SEAT_RUNS_SQL = """
WITH free AS (SELECT seat_id, seat_id - row_number() OVER (ORDER BY seat_id) AS grp
              FROM seat_status WHERE status = 0),
runs AS (SELECT grp, min(seat_id) AS run_start, count(*) AS run_length FROM free GROUP BY grp)
SELECT f.seat_id, r.run_start, r.run_length FROM free f JOIN runs r USING (grp)
WHERE r.run_length >= 2
"""


def seat_hash_partition(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Write seats partitioned by the non-negative remainder of their id and
    report each seat's partition as written."""
    path = scratch_root(spark, "seats-by-remainder")
    labelled = seats(spark, data_dir).withColumn("partition",
                                                 layout.remainder_label("seat_id", parts))
    layout.write_partitioned(labelled, path, "partition")
    return spark.read.schema(labelled.schema).parquet(path) \
        .select("seat_id", F.col("partition").cast("int"))


SEAT_HASH_PARTITION_SQL = """
SELECT seat_id, CAST(((seat_id % 4) + 4) % 4 AS INTEGER) AS partition FROM seat_status
"""
