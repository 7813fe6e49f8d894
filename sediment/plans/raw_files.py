"""Jobs over landed files as they lie on disk (``raw_files``): whole files,
some with other column types than declared, some damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sediment.functions.columns import is_data_file, ts_literal
from sediment.session import scratch_root
from sediment.sources import catalog
from sediment.sources.file_contents import conform, read_rows, with_readable
from sediment.sources.landing import PERSON_SCHEMA
from sediment.sources.tables import read_table

WITH_EMAIL = StructType([*PERSON_SCHEMA.fields, StructField("email", StringType())])
FIRST_RUN, LAST_RUN = "2024-08-01 00:00:00", "2025-09-01 00:00:00"


def arrived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files with the monthly run that reads them: the first one that
    starts after the file arrived.  Files that arrive after the last run wait."""
    next_month = F.add_months(F.trunc("arrived_at", "month"), 1).cast("timestamp_ntz")
    return (read_table(spark, data_dir, "raw_files")
            .where(is_data_file("file_path") & (F.col("arrived_at") < ts_literal(LAST_RUN)))
            .withColumn("run_time", F.greatest(next_month, ts_literal(FIRST_RUN))))


def bronze_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that cannot be decoded whole, with the run that met them
    and their size, so that they can be delivered again.  ``load_bronze`` takes
    no row of them."""
    checked = with_readable(arrived_files(spark, data_dir))
    path = f"{scratch_root(spark, 'raw-files')}/unreadable"
    checked.where(~F.col("readable")).select("file_path", "run_time", "size_bytes").write.parquet(path)
    return spark.read.parquet(path)


def load_bronze(spark: SparkSession, data_dir: str, table: str = "people_of_raw_files") -> str:
    """Load the readable files into a bronze table and set rows without an id
    aside in a quarantine beside it.  Returns the folder that holds both.

    The table starts with the columns all files have and gains the e-mail
    column when the files that hold it are appended.
    """
    root = scratch_root(spark, "raw-files")
    rows = conform(read_rows(arrived_files(spark, data_dir), WITH_EMAIL), WITH_EMAIL)
    rows.write.parquet(f"{root}/decoded")
    rows = spark.read.parquet(f"{root}/decoded")
    keyed, before_email = rows.where(F.col("id").isNotNull()).drop("lacks"), F.array_contains("lacks", "email")
    catalog.append_widening(spark, table, keyed.where(before_email).drop("email"), f"{root}/bronze")
    catalog.append_widening(spark, table, keyed.where(~before_email), f"{root}/bronze")
    rows.where(F.col("id").isNull()).drop("lacks").write.parquet(f"{root}/quarantine")
    return root


def bronze_mixed_type_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of landed files whose columns conflict in type, are missing or are
    new, in one table; values that fit no declared type stay as text."""
    table = "people_of_raw_files"
    load_bronze(spark, data_dir, table)
    return spark.table(table).select(*WITH_EMAIL.fieldNames(), "_rescued_data", "source_file")


def bronze_rescue_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that hold a value which does not fit the bronze schema, with
    the value's text in ``_rescued_data``; rows without an id are among them."""
    root = load_bronze(spark, data_dir)
    return (spark.read.parquet(f"{root}/decoded").where(F.col("_rescued_data").isNotNull())
            .drop("lacks"))
