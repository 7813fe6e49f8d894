"""Jobs that keep person records right across loads: which ids are one person,
whose data must be erased, and whose record follows an outdated extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.functions.columns import PERSON_COLUMNS, ssn_digits
from sediment.operators import layout
from sediment.operators.components import connected_components
from sediment.plans.changes import CHANGE_COLUMNS, change_feed, silver_state
from sediment.session import scratch_root
from sediment.sources.tables import read_table
from sediment.streaming.snapshots import SnapshotTable

# Id that the source gives to everyone it cannot match.
PLACEHOLDER_ID = 100000


def identity_groups(people: DataFrame) -> DataFrame:
    """Groups of ids that share a social security number or an e-mail address,
    directly or through other ids.

    Every id is linked to the smallest id with the same value, so a value that
    n ids share gives n links, not a link for every pair.
    """
    values = F.array(F.struct(F.lit("ssn").alias("kind"), ssn_digits("ssn").alias("value")),
                     F.struct(F.lit("email").alias("kind"), F.trim(F.lower("email")).alias("value")))
    held = people.select("id", F.explode(values).alias("v")).select("id", "v.*") \
        .where("value <> ''").distinct()
    first = held.groupBy("kind", "value").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = held.join(first, ["kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    ids = people.select("id").distinct()
    named = ids.join(groups, ids["id"] == groups["node"], "left") \
        .select("id", F.coalesce("component", "id").alias("person_id"))
    return named.join(named.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids_in_group")), "person_id") \
        .select("id", "person_id", "ids_in_group")


def people_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed ids belong to one person.  The placeholder id, which stands
    for many people, would join strangers and is left out."""
    people = read_table(spark, data_dir, "person_landing")
    return identity_groups(people.where(F.col("id").isNotNull() & (F.col("id") != PLACEHOLDER_ID)))


PEOPLE_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE people AS (SELECT * FROM person_landing WHERE id IS NOT NULL AND id <> 100000),
held AS (SELECT id, 's' || regexp_replace(ssn, '[- ]', '', 'g') AS value FROM people
         UNION SELECT id, 'e' || trim(lower(email)) FROM people),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM held x JOIN held y USING (value) WHERE length(value) > 1),
reached AS (SELECT DISTINCT id, id AS other FROM people
            UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT id, min(other) AS person_id, count(*) AS ids_in_group FROM reached GROUP BY id
"""


def purge_deleted(changes: DataFrame, bronze_path: str, silver: SnapshotTable) -> DataFrame:
    """Write bronze and silver anew without anyone whose last change is a delete.

    Bronze goes to the new folder ``bronze_path``, by version; silver gets a
    snapshot without tombstones of the erased people.  Once readers have moved
    to them, the owner deletes the old folders.  Returns the new bronze.
    """
    spark = changes.sparkSession
    gone = silver_state(changes).where("_deleted").select("id")
    layout.write_partitioned(changes.join(gone, "id", "left_anti"), bronze_path, "_commit_version")
    kept = spark.read.schema(changes.schema).parquet(bronze_path)
    silver.publish(silver_state(kept))
    return kept


def purge_deleted_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed after every trace of deleted people is erased."""
    root = scratch_root(spark, "purge")
    kept = purge_deleted(change_feed(spark, data_dir), f"{root}/changes", SnapshotTable(spark, f"{root}/silver"))
    return kept.select(*CHANGE_COLUMNS)


PURGE_DELETED_PEOPLE_SQL = f"""
WITH last AS (
  SELECT id, _change_type, row_number() OVER (PARTITION BY id ORDER BY _commit_version DESC,
         ingestion_time DESC NULLS LAST, source_file DESC NULLS LAST,
         CASE _change_type WHEN 'insert' THEN 1 WHEN 'update_postimage' THEN 2 ELSE 3 END DESC) AS place
  FROM person_changes WHERE id IS NOT NULL AND _change_type <> 'update_preimage')
SELECT {', '.join(CHANGE_COLUMNS)} FROM person_changes c
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.id = c.id AND place = 1 AND l._change_type = 'delete')
"""


def landed_versions(spark: SparkSession, data_dir: str, first_run: str = "2024-08-01",
                    last_run: str = "2025-09-01") -> DataFrame:
    """Landed rows with the bronze version that monthly runs give them: a run
    takes the files that arrived before it, and runs that read rows count up."""
    files = read_table(spark, data_dir, "landing_files") \
        .where(F.col("file_path").rlike(r"(^|/)[^_./][^/]*\.parquet$")) \
        .select("file_path", F.greatest(F.add_months(F.trunc("arrived_at", "month"), 1),
                                        F.lit(first_run).cast("date")).alias("run")) \
        .where(F.col("run") <= F.lit(last_run).cast("date"))
    rows = read_table(spark, data_dir, "person_landing").join(files, "file_path")
    # One row for each monthly run, so the ordering is over a handful of rows.
    runs = rows.select("run").distinct() \
        .withColumn("version", F.row_number().over(Window.orderBy("run")).cast("long"))
    return rows.join(F.broadcast(runs), "run").where(F.col("id").isNotNull())


def silver_outdated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose silver record follows an older extract than bronze holds,
    because late files were applied last."""
    order = ["version", "extracted_at", "file_path", "firstName", "lastName", "salary"]
    rest = [c for c in PERSON_COLUMNS[1:] if c not in order]
    people = landed_versions(spark, data_dir).groupBy("id").agg(
        F.max(F.struct(*order, *rest, "op")).alias("applied"),
        F.max(F.struct("extracted_at", "version")).alias("newest"))
    later = (F.col("newest.extracted_at") > F.col("applied.extracted_at")) \
        | (F.col("newest.extracted_at").isNotNull() & F.col("applied.extracted_at").isNull())
    return people.where(later).select(
        "id", F.col("applied.version").alias("applied_version"), F.col("applied.extracted_at").alias("applied_extract"),
        F.col("newest.version").alias("newest_version"), F.col("newest.extracted_at").alias("newest_extract"),
        (F.coalesce("applied.op", F.lit("insert")) != "delete").alias("in_silver"))


SILVER_OUTDATED_PEOPLE_SQL = """
WITH runs AS (SELECT unnest(generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH)) AS run),
files AS (SELECT file_path, (SELECT min(run) FROM runs WHERE run > arrived_at) AS run FROM landing_files
          WHERE regexp_matches(file_path, '(^|/)[^_./][^/]*\\.parquet$')),
landed AS (SELECT p.*, dense_rank() OVER (ORDER BY run) AS version
           FROM person_landing p JOIN files USING (file_path) WHERE run IS NOT NULL),
bronze AS (SELECT * FROM landed WHERE id IS NOT NULL),
applied AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC,
                extracted_at DESC NULLS LAST, file_path DESC, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                salary DESC NULLS LAST, middleName DESC NULLS LAST, gender DESC NULLS LAST,
                birthDate DESC NULLS LAST, ssn DESC NULLS LAST, op DESC NULLS LAST) AS place FROM bronze) WHERE place = 1),
newest AS (SELECT id, max(extracted_at) AS extract FROM bronze GROUP BY id)
SELECT a.id, a.version AS applied_version, a.extracted_at AS applied_extract,
       (SELECT max(b.version) FROM bronze b WHERE b.id = a.id AND b.extracted_at = n.extract) AS newest_version,
       n.extract AS newest_extract, coalesce(a.op, 'insert') <> 'delete' AS in_silver
FROM applied a JOIN newest n USING (id)
WHERE n.extract > a.extracted_at OR (a.extracted_at IS NULL AND n.extract IS NOT NULL)
"""
