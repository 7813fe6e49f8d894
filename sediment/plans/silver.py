"""Streaming jobs from the change feed to silver and to a change report.

The feed is published as a table partitioned by commit version, as the bronze
ingest leaves it, and the jobs stream from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sediment.functions.columns import PERSON_COLUMNS, change_type_rank
from sediment.operators import layout
from sediment.operators.changes import commit_history
from sediment.plans.changes import CHANGE_COLUMNS, SILVER_APPLY_CHANGES_SQL, change_feed
from sediment.session import scratch_root
from sediment.sources.catalog import drop_table
from sediment.streaming.landing_streams import stream_changes
from sediment.streaming.silver import FirstSeenSilver, SilverLoad
from sediment.streaming.snapshots import SnapshotTable
from sediment.streaming.summary import SummarisedSilver


def publish_changes(spark: SparkSession, data_dir: str, label: str) -> tuple[str, StructType]:
    """Write the change feed by commit version into ``changes`` under a fresh
    folder.  Returns the folder and the schema to read the feed with."""
    root, feed = scratch_root(spark, label), change_feed(spark, data_dir)
    layout.write_partitioned(feed, f"{root}/changes", "_commit_version")
    return root, feed.schema


def silver_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after streaming the change feed: one row per live person with
    the latest values, deletes removing the person."""
    root, schema = publish_changes(spark, data_dir, "silver")
    load = SilverLoad(spark, f"{root}/changes", f"{root}/silver", schema=schema,
                      buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    load.run()
    return load.silver()


def silver_first_seen_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-row-wins silver: per key only a change of its lowest version is
    merged; later changes never reach silver."""
    root, schema = publish_changes(spark, data_dir, "silver-first-seen")
    load = FirstSeenSilver(spark, f"{root}/changes", f"{root}/silver", start_version=1, schema=schema)
    load.run()
    return load.silver()


def silver_rerun_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver figures after a full load and after a restart with nothing new,
    which must merge no batch."""
    root, schema = publish_changes(spark, data_dir, "silver-rerun")
    out = []
    for attempt in (1, 2):
        load = SilverLoad(spark, f"{root}/changes", f"{root}/silver", schema=schema)
        merged = load.run()
        figures = load.silver().agg(F.count(F.lit(1)), F.sum("salary")).first()
        out.append((attempt, merged, figures[0], figures[1]))
    return spark.createDataFrame(
        out, "attempt int, batches_merged bigint, silver_rows bigint, silver_salary_sum bigint")


SILVER_RERUN_IDLE_SQL = f"""
WITH silver AS ({SILVER_APPLY_CHANGES_SQL})
SELECT 1 AS attempt, (SELECT CAST(count(*) > 0 AS BIGINT) FROM person_changes) AS batches_merged, count(*) AS silver_rows,
       CAST(sum(salary) AS BIGINT) AS silver_salary_sum FROM silver
UNION ALL
SELECT 2, 0, count(*), CAST(sum(salary) AS BIGINT) FROM silver
"""


def silver_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of silver after a full load, after emptying the table,
    and after loading it again from the first version with a new stream
    position."""
    root, schema = publish_changes(spark, data_dir, "silver-reload")
    stages = []

    def record(stage: str, load: SilverLoad) -> None:
        silver = load.silver()
        stages.append((stage, silver.count(), silver.columns))

    load = SilverLoad(spark, f"{root}/changes", f"{root}/silver", schema=schema)
    load.run()
    record("loaded", load)
    load.table.truncate()
    record("truncated", load)
    reload = SilverLoad(spark, f"{root}/changes", f"{root}/silver", schema=schema,
                        checkpoint=f"{root}/reload")
    reload.run()
    record("reloaded", reload)
    return spark.createDataFrame(
        stages, "stage string, silver_rows bigint, column_names array<string>")


SILVER_TRUNCATE_RELOAD_SQL = f"""
WITH silver AS ({SILVER_APPLY_CHANGES_SQL})
SELECT stage, CASE stage WHEN 'truncated' THEN 0 ELSE (SELECT count(*) FROM silver) END AS silver_rows,
       ['id', 'firstName', 'middleName', 'lastName', 'gender', 'birthDate', 'ssn', 'salary',
        'bronze_version', 'change_type', 'commit_timestamp'] AS column_names
FROM (VALUES ('loaded'), ('truncated'), ('reloaded')) s(stage)
"""


def stream_changes_since_time(spark: SparkSession, data_dir: str,
                              start_time: str | None = "2025-03-01 00:00:00") -> DataFrame:
    """Change rows committed at or after a start time, streamed from the
    version the commit history resolves it to; a restart adds nothing."""
    root, schema = publish_changes(spark, data_dir, "change-stream")
    drop_table(spark, "people_changes_since")
    history = commit_history(spark.read.schema(schema).parquet(f"{root}/changes"))
    args = (spark, f"{root}/changes", f"{root}/out", f"{root}/checkpoint", schema, start_time,
            history, "people_changes_since")
    stream_changes(*args)
    return stream_changes(*args).select(*CHANGE_COLUMNS)


STREAM_CHANGES_SINCE_TIME_SQL = f"""
SELECT {', '.join(CHANGE_COLUMNS)} FROM person_changes
WHERE _commit_timestamp >= TIMESTAMP '2025-03-01 00:00:00'
"""


def _current_records(changes: DataFrame) -> DataFrame:
    """Each live person's record after some changes, with its bronze version.
    Changes tied in every other respect are ordered by the record itself."""
    order = ["_commit_version", "ingestion_time", "source_file"]
    last = F.max(F.struct(*order, change_type_rank("_change_type").alias("rank"), *PERSON_COLUMNS[1:],
                          "_change_type"))
    return changes.where("id IS NOT NULL AND _change_type <> 'update_preimage'") \
        .groupBy("id").agg(last.alias("last")).where("last._change_type <> 'delete'") \
        .select("id", *[f"last.{c}" for c in PERSON_COLUMNS[1:]], F.col("last._commit_version").alias("bronze_version"))


def silver_withdraw_load(spark: SparkSession, data_dir: str, version: int = 20) -> DataFrame:
    """Withdraw one faulty load from bronze and repair silver: everyone whose
    record changes by it, with the record they have afterwards.

    Only people named in the withdrawn load can change, so only their records are
    derived anew.
    """
    root, feed = scratch_root(spark, "withdraw"), change_feed(spark, data_dir)
    silver = SnapshotTable(spark, f"{root}/silver")
    silver.publish(_current_records(feed))
    loaded = silver.read()
    layout.write_partitioned(feed.where(F.col("_commit_version") != version), f"{root}/changes", "_commit_version")
    kept = spark.read.schema(feed.schema).parquet(f"{root}/changes")
    named = feed.where(F.col("_commit_version") == version).select("id").distinct()
    before = loaded.join(named, "id", "left_semi")
    _current_records(kept.join(named, "id", "left_semi")).write.parquet(f"{root}/repaired")
    after = spark.read.schema(loaded.schema).parquet(f"{root}/repaired")
    silver.publish(loaded.join(named, "id", "left_anti").unionByName(after))
    fields = [c for c in loaded.columns if c != "id"]
    pairs = before.select("id", F.struct(*fields).alias("old")) \
        .join(after.select("id", F.struct(*fields).alias("new")), "id", "full") \
        .where(~F.col("old").eqNullSafe(F.col("new")))
    action = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "revived").otherwise("restored")
    return pairs.select("id", action.alias("action"), *[f"new.{c}" for c in fields])


_RECORDS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _commit_version DESC, ingestion_time DESC, source_file DESC,
      CASE _change_type WHEN 'insert' THEN 1 WHEN 'update_postimage' THEN 2 ELSE 3 END DESC,
      firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST,
      birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) AS place
  FROM person_changes WHERE id IS NOT NULL AND _change_type <> 'update_preimage' AND {kept})
WHERE place = 1 AND _change_type <> 'delete'
"""

SILVER_WITHDRAW_LOAD_SQL = f"""
WITH old AS ({_RECORDS_SQL.format(kept='true')}), new AS ({_RECORDS_SQL.format(kept='_commit_version <> 20')})
SELECT id, CASE WHEN new._commit_version IS NULL THEN 'removed' WHEN old._commit_version IS NULL THEN 'revived'
                ELSE 'restored' END AS action,
       new.firstName, new.middleName, new.lastName, new.gender, new.birthDate, new.ssn, new.salary,
       new._commit_version AS bronze_version
FROM old FULL JOIN new USING (id)
WHERE (old.firstName, old.middleName, old.lastName, old.gender, old.birthDate, old.ssn, old.salary, old._commit_version)
      IS DISTINCT FROM
      (new.firstName, new.middleName, new.lastName, new.gender, new.birthDate, new.ssn, new.salary, new._commit_version)
"""


def gold_people_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and salaries by birth decade, kept up to date from the change feed."""
    root, schema = publish_changes(spark, data_dir, "gold")
    load = SummarisedSilver(spark, f"{root}/changes", f"{root}/silver", schema=schema,
                            buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    load.run()
    return load.summary()


GOLD_PEOPLE_SUMMARY_SQL = f"""
SELECT CAST(floor(year(birthDate) / 10) * 10 AS INT) AS birth_decade, count(*) AS people,
       count(salary) AS people_with_salary, CAST(sum(salary) AS BIGINT) AS salary_sum, max(salary) AS highest_salary
FROM ({_RECORDS_SQL.format(kept='true')}) GROUP BY 1
"""
