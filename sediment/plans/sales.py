"""Jobs over product_sales: range and list partitions, ANY, pivots and a
whole-table running total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sediment.operators import layout
from sediment.operators.ordered import running_total
from sediment.operators.subqueries import equals_any
from sediment.session import scratch_root
from sediment.sources.tables import read_table

# Year ranges: name and exclusive upper bound (None is the MAXVALUE catch-all).
YEAR_RANGES = [("p0", 2021), ("p1", 2023), ("p2", 2025), ("p3", None)]

# Region lists, compared exactly; a region in no list is rejected.
REGION_LISTS = {"p_ns": ["North", "South"], "p_ew": ["East", "West"], "p_c": ["Central"]}

# Regions turned into pivot columns, in output order.
PIVOT_REGIONS = ["North", "South", "East", "West", "Central"]

# Years turned into conditional-sum columns.
PIVOT_YEARS = list(range(2019, 2026))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_sales")


def write_year_ranges(df: DataFrame, path: str) -> StructType:
    """Write sales into one folder per named year range; returns the
    written schema (the partition column last)."""
    labelled = df.withColumn("partition", layout.range_label("sale_year", YEAR_RANGES))
    layout.write_partitioned(labelled, path, "partition")
    return labelled.schema


def read_partition(spark: SparkSession, path: str, name: str,
                   schema: StructType | None = None) -> DataFrame:
    """Read one named partition; the filter on the partition column prunes
    every other folder before any file is opened."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col("partition") == name)


def sales_year_range_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount per year-range partition, read back from the written
    partitioned table."""
    path = scratch_root(spark, "sales-by-year-range")
    schema = write_year_ranges(sales(spark, data_dir), path)
    return (spark.read.schema(schema).parquet(path).groupBy("partition")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("amount").cast("decimal(22,2)").alias("amount_total")))


SALES_YEAR_RANGE_PARTITION_SQL = """
SELECT CASE WHEN sale_year IS NULL OR sale_year < 2021 THEN 'p0'
            WHEN sale_year < 2023 THEN 'p1' WHEN sale_year < 2025 THEN 'p2' ELSE 'p3' END AS partition,
       count(*) AS rows, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total
FROM product_sales GROUP BY 1
"""


def sales_region_list_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route sales by region lists into partition folders; rows in no list are
    set aside with their sale_id.  Returns rows per partition plus
    'rejected'."""
    root = scratch_root(spark, "sales-by-region-list")
    labelled = sales(spark, data_dir).withColumn("partition",
                                                 layout.list_label("region", REGION_LISTS))
    layout.write_partitioned(labelled.where(F.col("partition").isNotNull()), f"{root}/table",
                             "partition")
    labelled.where(F.col("partition").isNull()).drop("partition") \
        .write.mode("errorifexists").parquet(f"{root}/rejected")
    accepted = spark.read.schema(labelled.schema).parquet(f"{root}/table") \
        .groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    rejected = spark.read.schema(labelled.drop("partition").schema).parquet(f"{root}/rejected") \
        .agg(F.count(F.lit(1)).alias("rows")) \
        .where(F.col("rows") > 0).select(F.lit("rejected").alias("partition"), "rows")
    return accepted.unionByName(rejected)


SALES_REGION_LIST_PARTITION_SQL = """
SELECT CASE WHEN region IN ('North', 'South') THEN 'p_ns' WHEN region IN ('East', 'West') THEN 'p_ew'
            WHEN region = 'Central' THEN 'p_c' ELSE 'rejected' END AS partition,
       count(*) AS rows
FROM product_sales GROUP BY 1
"""


def sales_price_any_discounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose price equals ANY price of a discounted West-region sale."""
    rows = sales(spark, data_dir)
    members = rows.where((F.col("region") == "West") & (F.col("discount") > 0)).select("price")
    return equals_any(rows, "price", members, "price").select("sale_id", "product", "price")


SALES_PRICE_ANY_DISCOUNTED_SQL = """
SELECT sale_id, product, price FROM product_sales
WHERE price IN (SELECT price FROM product_sales WHERE region = 'West' AND discount > 0)
"""


def sales_pivot_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed regions as columns of summed amounts, one row per year."""
    rows = sales(spark, data_dir).where(F.col("region").isin(PIVOT_REGIONS))
    pivoted = rows.groupBy("sale_year").pivot("region", PIVOT_REGIONS).sum("amount")
    return pivoted.select("sale_year", *[F.col(r).cast("decimal(22,2)").alias(r)
                                         for r in PIVOT_REGIONS])


SALES_PIVOT_REGION_YEAR_SQL = """
SELECT sale_year,
  CAST(sum(amount) FILTER (WHERE region = 'North') AS DECIMAL(22,2)) AS North,
  CAST(sum(amount) FILTER (WHERE region = 'South') AS DECIMAL(22,2)) AS South,
  CAST(sum(amount) FILTER (WHERE region = 'East') AS DECIMAL(22,2)) AS East,
  CAST(sum(amount) FILTER (WHERE region = 'West') AS DECIMAL(22,2)) AS West,
  CAST(sum(amount) FILTER (WHERE region = 'Central') AS DECIMAL(22,2)) AS Central
FROM product_sales WHERE region IN ('North', 'South', 'East', 'West', 'Central')
GROUP BY sale_year
"""


def sales_pivot_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts by year as conditional sums, one row per raw region value."""
    return sales(spark, data_dir).groupBy("region").agg(*[
        F.sum(F.when(F.col("sale_year") == y, F.col("amount"))).cast("decimal(22,2)")
         .alias(f"y{y}") for y in PIVOT_YEARS])


SALES_PIVOT_CONDITIONAL_SQL = "SELECT region, " + ", ".join(
    f"CAST(sum(CASE WHEN sale_year = {y} THEN amount END) AS DECIMAL(22,2)) AS y{y}"
    for y in PIVOT_YEARS) + " FROM product_sales GROUP BY region"


def sales_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative amount in sale id order over the whole table, computed by
    ranges with carried offsets instead of one window task."""
    rows = sales(spark, data_dir).select("sale_id", "amount")
    return running_total(rows, [("sale_id", "asc")], "amount", "running_total",
                         unique=True).select(
        "sale_id", "amount", F.col("running_total").cast("decimal(28,2)"))


SALES_RUNNING_TOTAL_SQL = """
SELECT sale_id, amount, CAST(sum(amount) OVER (ORDER BY sale_id) AS DECIMAL(28,2)) AS running_total
FROM product_sales
"""


def sales_best_sellers(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """The best-selling products of every region and year, with their share of
    the region's sales and their revenue of the year before."""
    sold = sales(spark, data_dir).withColumn("region", F.lower(F.trim("region"))) \
        .where("region IS NOT NULL AND sale_year IS NOT NULL") \
        .groupBy("region", "sale_year", "product").agg(F.sum("amount").alias("revenue"))
    totals = sold.groupBy("region", "sale_year").agg(F.sum("revenue").alias("total"))
    before = sold.select("region", (F.col("sale_year") + 1).alias("sale_year"), "product",
                         F.col("revenue").alias("previous_revenue"))
    order = Window.partitionBy("region", "sale_year").orderBy(F.desc("revenue"), "product")
    share = F.col("revenue").cast("double") / F.nullif(F.col("total").cast("double"), F.lit(0.0))
    return sold.withColumn("position", F.row_number().over(order)).where(F.col("position") <= places) \
        .join(totals, ["region", "sale_year"]).join(before, ["region", "sale_year", "product"], "left") \
        .select("region", "sale_year", "position", "product", "revenue", share.alias("revenue_share"),
                "previous_revenue")


SALES_BEST_SELLERS_SQL = """
WITH sold AS (SELECT lower(trim(region)) AS region, sale_year, product, sum(amount) AS revenue
              FROM product_sales WHERE region IS NOT NULL AND sale_year IS NOT NULL GROUP BY 1, 2, 3),
placed AS (SELECT *, row_number() OVER (PARTITION BY region, sale_year ORDER BY revenue DESC, product) AS position,
                  sum(revenue) OVER (PARTITION BY region, sale_year) AS total FROM sold)
SELECT p.region, p.sale_year, CAST(p.position AS INTEGER) AS position, p.product, p.revenue,
       CAST(p.revenue AS DOUBLE) / nullif(CAST(p.total AS DOUBLE), 0) AS revenue_share,
       b.revenue AS previous_revenue
FROM placed p LEFT JOIN sold b ON b.region = p.region AND b.product = p.product AND b.sale_year + 1 = p.sale_year
WHERE p.position <= 3
"""
