"""Bronze and silver jobs on small landing trees built in the test."""

from __future__ import annotations

import os
import uuid

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sediment.functions.columns import PERSON_COLUMNS
from sediment.operators import merge
from sediment.sources.landing import read_csv_typed, merge_schemas, PERSON_SCHEMA, EXTRACT_EXTRA, rescue
from sediment.streaming.bronze import BronzeIngest
from sediment.streaming.silver import SilverLoad
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _person(i, salary=100, op="insert", email=None, with_email=False):
    # Made-up people for the test.
    row = {"id": i, "firstName": f"Ann{i}", "middleName": None, "lastName": "Lee",
           "gender": "F", "birthDate": None, "ssn": "000-00-0000", "salary": salary,
           "op": op, "extracted_at": None}
    if with_email:
        row["email"] = email
    return row


def _write(root, rel, people, when):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    types = {"id": pa.int64(), "salary": pa.int32(), "birthDate": pa.timestamp("us"),
             "extracted_at": pa.timestamp("us")}
    cols = list(people[0].keys()) if people else ["id"]
    table = pa.table({c: pa.array([p[c] for p in people], type=types.get(c, pa.string()))
                      for c in cols})
    pq.write_table(table, path)
    os.utime(path, (when, when))


def test_bronze_versions_quarantine_schema_and_idle_rerun(spark, tmp_dir):
    land = f"{tmp_dir}/landing"
    _write(land, "customer/2024/07/part-0.parquet", [_person(1), _person(None), _person(2)], 1e9)
    open(os.path.join(land, "customer/2024/07/_SUCCESS"), "w").close()
    os.makedirs(f"{land}/customer/2024/08")
    open(f"{land}/customer/2024/08/part-9.parquet", "wb").close()  # zero bytes
    ingest = BronzeIngest(spark, land, f"{tmp_dir}/tables")
    first = ingest.run("2024-08-01 00:00:00")
    assert first == {"versions_added": 1, "rows_added": 2}
    # A later file brings a new column; a corrupt file must not stop the run.
    _write(land, "customer/2025/01/part-0.parquet",
           [_person(1, 200, "update", "a@x.example", True)], 1e9 + 100)
    with open(f"{land}/customer/2025/01/part-1.parquet", "wb") as out:
        out.write(b"this is not parquet")  # deliberately corrupt file made up for the test
    second = ingest.run("2025-02-01 00:00:00")
    assert second == {"versions_added": 1, "rows_added": 1}
    bronze = ingest.bronze()
    got = sorted((r["id"], r["_commit_version"], r["email"], r["_change_type"])
                 for r in bronze.collect())
    assert got == [(1, 1, None, "insert"), (1, 2, "a@x.example", "update"), (2, 1, None, "insert")]
    assert [r["reason"] for r in ingest.quarantine().collect()] == ["null_id"]
    audit = {r["_commit_version"]: (r["files_read"], r["rows_written"], r["rows_quarantined"])
             for r in ingest.audit_log().collect()}
    assert audit == {1: (2, 2, 1), 2: (2, 1, 0)}
    assert spark.read.parquet(f"{tmp_dir}/tables/unreadable").count() == 1
    idle = BronzeIngest(spark, land, f"{tmp_dir}/tables").run("2025-03-01 00:00:00")
    assert idle == {"versions_added": 0, "rows_added": 0}
    assert ingest.bronze().count() == 3


def _change_table(spark, root, rows):
    df = spark.createDataFrame(rows, "id long, salary int, _change_type string, "
                                     "_commit_version long, ts string")
    df = (df.withColumn("_commit_timestamp", F.col("ts").cast("timestamp_ntz"))
            .withColumn("ingestion_time", F.col("_commit_timestamp"))
            .withColumn("source_file", F.lit("f"))
            .select(*[F.lit(None).cast("string").alias(c) if c not in ("id", "salary")
                      else F.col(c) for c in PERSON_COLUMNS],
                    "ingestion_time", "source_file", "_change_type", "_commit_version",
                    "_commit_timestamp"))
    df = df.withColumn("birthDate", F.col("birthDate").cast("timestamp_ntz"))
    df.write.mode("append").partitionBy("_commit_version").parquet(root)


def test_silver_split_replay_and_idle(spark, tmp_dir):
    batch1 = [(1, 10, "insert", 1, "2025-01-01"), (2, 20, "insert", 1, "2025-01-01"),
              (None, 5, "insert", 1, "2025-01-01")]
    batch2 = [(1, 10, "update_preimage", 2, "2025-01-02"), (1, 11, "update_postimage", 2, "2025-01-02"),
              (2, 20, "delete", 3, "2025-01-03"), (3, 30, "insert", 3, "2025-01-03")]
    _change_table(spark, f"{tmp_dir}/changes", batch1)
    load = SilverLoad(spark, f"{tmp_dir}/changes", f"{tmp_dir}/silver")
    assert load.run() == 1
    _change_table(spark, f"{tmp_dir}/changes", batch2)
    assert SilverLoad(spark, f"{tmp_dir}/changes", f"{tmp_dir}/silver").run() == 1
    assert SilverLoad(spark, f"{tmp_dir}/changes", f"{tmp_dir}/silver").run() == 0
    got = sorted((r["id"], r["salary"], r["bronze_version"]) for r in load.silver().collect())
    assert got == [(1, 11, 2), (3, 30, 3)]
    # One load over all versions at once gives the same silver.
    whole = SilverLoad(spark, f"{tmp_dir}/changes", f"{tmp_dir}/silver2")
    whole.run()
    assert sorted(tuple(r) for r in whole.silver().select("id", "salary", "bronze_version")
                  .collect()) == got
    # Replaying a batch that was already applied changes nothing.
    state = load.state()
    again = merge.apply_changes(state, spark.read.parquet(f"{tmp_dir}/changes"), PERSON_COLUMNS)
    assert sorted(tuple(r) for r in merge.visible(again).select("id", "salary", "bronze_version")
                  .collect()) == got


def test_schema_merge_widens_and_appends():
    saved = StructType([StructField("id", LongType()), StructField("salary", StringType())])
    seen = StructType([StructField("ID", LongType()), StructField("email", StringType())])
    merged = merge_schemas(saved, seen)
    assert [f.name for f in merged.fields] == ["id", "salary", "email"]
    assert merge_schemas(StructType(PERSON_SCHEMA.fields), StructType(EXTRACT_EXTRA.fields)) \
        .fieldNames()[-3:] == ["email", "op", "extracted_at"]


def test_rescue_keeps_values_that_do_not_fit(spark):
    df = spark.createDataFrame([("1", "19k", "x"), ("2", "300", None), (None, None, None)],
                               "id string, salary string, extra string")
    declared = StructType([StructField("id", LongType()),
                           StructField("salary", PERSON_SCHEMA["salary"].dataType)])
    got = [(r["id"], r["salary"], r["_rescued_data"]) for r in rescue(df, declared).collect()]
    assert got == [(1, None, '{"salary":"19k","extra":"x"}'), (2, 300, None), (None, None, None)]


def test_bucketed_silver_survives_restart_and_matches(spark, tmp_dir):
    from sediment.sources import catalog
    batch1 = [(i, i * 10, "insert", 1, "2025-01-01") for i in range(1, 30)]
    batch2 = [(i, i * 11, "update_postimage", 2, "2025-01-02") for i in range(1, 30, 3)]
    batch2 += [(i, 0, "delete", 2, "2025-01-02") for i in range(2, 30, 5)]
    _change_table(spark, f"{tmp_dir}/changes", batch1)
    first = SilverLoad(spark, f"{tmp_dir}/changes", f"{tmp_dir}/silver", buckets=4,
                       table_name="restart_silver")
    assert first.run() == 1
    # A new session starts with an empty catalog: forget the registration.
    catalog.drop_table(spark, "restart_silver_state")
    _change_table(spark, f"{tmp_dir}/changes", batch2)
    second = SilverLoad(spark, f"{tmp_dir}/changes", f"{tmp_dir}/silver", buckets=4,
                        table_name="restart_silver")
    assert second.run() == 1
    plain = SilverLoad(spark, f"{tmp_dir}/changes", f"{tmp_dir}/plain")
    plain.run()
    cols = ["id", "salary", "bronze_version", "change_type"]
    assert sorted(tuple(r) for r in second.silver().select(*cols).collect()) == \
        sorted(tuple(r) for r in plain.silver().select(*cols).collect())
    # The next merge reads the stored state as a bucketed scan: no shuffle
    # of the state side, only of the new changes.
    merged = merge.apply_changes(second.state(), spark.read.parquet(f"{tmp_dir}/changes"),
                                 PERSON_COLUMNS, buckets=4)
    text = spark._jvm.PythonSQLUtils.explainString(merged._jdf.queryExecution(), "formatted")
    assert "Bucketed: true" in text
    tree = text.split("\n\n")[0].splitlines()
    join = next(i for i, line in enumerate(tree) if "SortMergeJoin" in line)
    assert "Sort" in tree[join + 1] and "restart_silver_state" in tree[join + 2]


def test_csv_typed_read_and_landing(spark, tmp_dir):
    from sediment.sources.landing import land_extract, read_csv_typed
    # Made-up people for the test; one salary does not parse, one line is quoted.
    text = ("ID,FIRSTNAME,MIDDLENAME,LASTNAME,GENDER,BIRTHDATE,SSN,SALARY\n"
            "1, Ann ,,Lee,F,1980-01-02 03:04:05,905-52-9038,100\n"
            '2,"Bo, Jr.",Ézra,Ng,M,,,abc\n'
            "3,Cy,,,U,1990-05-06 00:00:00,000000000,\n")
    path = f"{tmp_dir}/people.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    got = [tuple(r) for r in read_csv_typed(spark, path, PERSON_SCHEMA).orderBy("id").collect()]
    assert [g[0] for g in got] == [1, 2, 3]
    assert got[0][1] == " Ann " and got[0][2] is None and got[0][7] == 100
    assert got[1][1] == "Bo, Jr." and got[1][2] == "Ézra" and got[1][7] is None
    assert got[2][3] is None and got[2][6] == "000000000"
    folder = f"{tmp_dir}/landing/2024/07"
    first = land_extract(spark, path, folder, 2, PERSON_SCHEMA).first()
    again = land_extract(spark, path, folder, 2, PERSON_SCHEMA).first()
    assert (first["rows_written"], first["files_written"]) == (3, 2)
    assert (again["rows_written"], again["files_written"]) == (3, 2)  # a re-run replaces


def test_bronze_conforms_drifted_types(spark, tmp_dir):
    land = f"{tmp_dir}/landing"
    _write(land, "customer/2024/07/part-0.parquet", [_person(1, 10)], 1e9)
    # A later file carries salary as BIGINT, one value too large for INT.
    path = os.path.join(land, "customer/2024/08/part-0.parquet")
    os.makedirs(os.path.dirname(path))
    pq.write_table(pa.table({"id": pa.array([2, 3], pa.int64()),
                             "salary": pa.array([20, 5_000_000_000], pa.int64()),
                             "op": pa.array(["insert", "insert"])}), path)
    os.utime(path, (1e9 + 50, 1e9 + 50))
    ingest = BronzeIngest(spark, land, f"{tmp_dir}/tables")
    ingest.run("2024-09-01 00:00:00")
    stored = spark.read.parquet(f"{tmp_dir}/tables/bronze")
    assert dict(stored.dtypes)["salary"] == "int"
    got = {r["id"]: (r["salary"], r["_rescued_data"]) for r in stored.collect()}
    assert got == {1: (10, None), 2: (20, None), 3: (None, '{"salary":"5000000000"}')}
    assert sorted(r["id"] for r in ingest.bronze().collect()) == [1, 2, 3]


def test_bronze_keeps_rows_of_files_whose_types_conflict(spark, tmp_dir):
    import datetime
    land = f"{tmp_dir}/landing"
    os.makedirs(f"{land}/customer/2024/07")
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()),
                             "birthDate": pa.array([datetime.datetime(2000, 1, 1)], pa.timestamp("us")),
                             "op": pa.array(["insert"])}), f"{land}/customer/2024/07/a.parquet")
    # A later file carries birthDate as text, one value not a timestamp.
    os.makedirs(f"{land}/customer/2024/08")
    pq.write_table(pa.table({"id": pa.array([2, 3, None], pa.int64()),
                             "birthDate": pa.array(["1990-02-03 00:00:00", "junk", None]),
                             "op": pa.array(["insert", "insert", "insert"])}),
                   f"{land}/customer/2024/08/b.parquet")
    ingest = BronzeIngest(spark, land, f"{tmp_dir}/tables")
    assert ingest.run("2024-09-01 00:00:00") == {"versions_added": 1, "rows_added": 3}
    stored = {r["id"]: (r["birthDate"], r["_rescued_data"])
              for r in spark.read.parquet(f"{tmp_dir}/tables/bronze").collect()}
    assert stored == {1: (datetime.datetime(2000, 1, 1), None),
                      2: (datetime.datetime(1990, 2, 3), None),
                      3: (None, '{"birthDate":"junk"}')}
    assert ingest.quarantine().count() == 1
    files = {r["file_path"]: r["rows"] for r in spark.read.parquet(f"{tmp_dir}/tables/files").collect()}
    assert files == {"customer/2024/07/a.parquet": 1, "customer/2024/08/b.parquet": 3}


def test_first_seen_silver_keeps_lowest_version_across_runs(spark, tmp_dir):
    from sediment.streaming.silver import FirstSeenSilver
    _change_table(spark, f"{tmp_dir}/changes", [(1, 10, "insert", 1, "2025-01-01"),
                                                (None, 5, "insert", 1, "2025-01-01")])
    load = FirstSeenSilver(spark, f"{tmp_dir}/changes", f"{tmp_dir}/silver")
    load.run()
    _change_table(spark, f"{tmp_dir}/changes", [(1, 99, "update_postimage", 2, "2025-01-02"),
                                                (2, 20, "insert", 2, "2025-01-02"),
                                                (None, 6, "insert", 2, "2025-01-02")])
    FirstSeenSilver(spark, f"{tmp_dir}/changes", f"{tmp_dir}/silver").run()
    got = sorted(((r["id"] or -1), r["salary"], r["bronze_version"])
                 for r in load.silver().collect())
    assert got == [(-1, 5, 1), (1, 10, 1), (2, 20, 2)]


def test_bronze_backfill_in_bounded_batches(spark, tmp_dir):
    land = f"{tmp_dir}/landing"
    for i in range(5):
        _write(land, f"customer/2024/07/part-{i}.parquet", [_person(i + 1)], 1e9 + i)
    ingest = BronzeIngest(spark, land, f"{tmp_dir}/tables", files_per_batch=2)
    assert ingest.run("2024-08-01 00:00:00") == {"versions_added": 3, "rows_added": 5}
    audit = sorted((r["_commit_version"], r["files_read"]) for r in ingest.audit_log().collect())
    assert audit == [(1, 2), (2, 2), (3, 1)]
    assert sorted(r["id"] for r in ingest.bronze().collect()) == [1, 2, 3, 4, 5]


def test_bronze_bounded_batches_list_corrupt_files(spark, tmp_dir):
    land = f"{tmp_dir}/landing"
    for i in range(3):
        _write(land, f"customer/2024/07/part-{i}.parquet", [_person(i + 1)], 1e9 + i)
    with open(f"{land}/customer/2024/07/part-9.parquet", "wb") as out:
        out.write(b"not parquet at all")  # deliberately corrupt file made up for the test
    ingest = BronzeIngest(spark, land, f"{tmp_dir}/tables", files_per_batch=2)
    assert ingest.run("2024-08-01 00:00:00")["rows_added"] == 3
    bad = [r["file_path"] for r in spark.read.parquet(f"{tmp_dir}/tables/unreadable").collect()]
    assert bad == ["customer/2024/07/part-9.parquet"]
    assert BronzeIngest(spark, land, f"{tmp_dir}/tables", files_per_batch=2) \
        .run("2024-09-01 00:00:00")["versions_added"] == 0


def test_bronze_refuses_a_new_checkpoint_over_existing_commits(spark, tmp_dir):
    import pytest
    from sediment.sources.fs import CheckpointMismatch
    land = f"{tmp_dir}/landing"
    _write(land, "customer/2024/07/part-0.parquet", [_person(1)], 1e9)
    BronzeIngest(spark, land, f"{tmp_dir}/tables").run("2024-08-01 00:00:00")
    _write(land, "customer/2024/08/part-0.parquet", [_person(2)], 1e9 + 10)
    fresh = BronzeIngest(spark, land, f"{tmp_dir}/tables", checkpoint=f"{tmp_dir}/other_cp")
    with pytest.raises(CheckpointMismatch):
        fresh.run("2024-09-01 00:00:00")


def test_bronze_run_before_anything_landed(spark, tmp_dir):
    ingest = BronzeIngest(spark, f"{tmp_dir}/not_yet", f"{tmp_dir}/tables")
    assert ingest.run("2024-08-01 00:00:00") == {"versions_added": 0, "rows_added": 0}
    assert ingest.bronze().count() == 0 and ingest.audit_log().count() == 0


def test_silver_run_before_any_change(spark, tmp_dir):
    load = SilverLoad(spark, f"{tmp_dir}/no_changes", f"{tmp_dir}/silver")
    assert load.run() == 0 and load.silver().count() == 0


def test_crash_inside_a_version_neither_doubles_nor_loses_rows(spark, tmp_dir, monkeypatch):
    land = f"{tmp_dir}/landing"
    _write(land, "customer/2024/07/part-0.parquet", [_person(1), _person(2), _person(None)], 1e9)
    write = BronzeIngest._write_part

    def stop_before_audit(self, df, table, version):
        if table == "audit":
            raise RuntimeError("stopped for the test")
        write(self, df, table, version)

    monkeypatch.setattr(BronzeIngest, "_write_part", stop_before_audit)
    with pytest.raises(Exception, match="stopped for the test"):
        BronzeIngest(spark, land, f"{tmp_dir}/tables").run("2024-08-01 00:00:00")
    monkeypatch.undo()
    # A file with a conflicting column type lands before the retry.
    pq.write_table(pa.table({"id": pa.array([7], pa.int64()), "salary": ["many"]}),
                   f"{land}/customer/2024/07/part-1.parquet")
    again = BronzeIngest(spark, land, f"{tmp_dir}/tables")
    again.run("2024-08-02 00:00:00")
    again.run("2024-08-03 00:00:00")
    assert sorted(r.id for r in again.bronze().collect()) == [1, 2, 7]
    assert again.quarantine().count() == 1


def test_named_silver_without_changes_is_empty(spark, tmp_dir):
    spark.sql("CREATE OR REPLACE TEMP VIEW earlier_load AS SELECT 1 AS id")
    load = SilverLoad(spark, f"{tmp_dir}/none", f"{tmp_dir}/silver", table_name="earlier_load")
    assert load.run() == 0 and load.silver().isEmpty()


def test_csv_quotes_and_backslashes_survive(spark, tmp_dir):
    names = ['Ann "Bo" Lee', "back\\slash", 'ends with "', "a,b"]  # made up for the test
    pd.DataFrame({"id": range(4), "name": names}).to_csv(f"{tmp_dir}/people.csv", index=False)
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    found = read_csv_typed(spark, f"{tmp_dir}/people.csv", schema).orderBy("id").collect()
    assert [r.name for r in found] == names


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_damaged_files_are_listed_and_give_no_row(spark, tmp_dir, files_per_batch):
    # Made-up files, two of them overwritten inside with both ends intact: one
    # in its second row group, one in its first page.
    os.makedirs(f"{tmp_dir}/landing/2025/01")
    for name, damage in (("whole", None), ("late", 0.6), ("early", 0.0)):
        path = f"{tmp_dir}/landing/2025/01/{name}.parquet"
        ids = pa.array(range(20_000), pa.int64())
        pq.write_table(pa.table({"id": ids}), path, row_group_size=10_000, use_dictionary=False)
        if damage is not None:
            with open(path, "r+b") as out:
                out.seek(4 + int(os.path.getsize(path) * damage))
                out.write(b"\xff" * (os.path.getsize(path) // 4))
    ingest = BronzeIngest(spark, f"{tmp_dir}/landing", f"{tmp_dir}/tables",
                          files_per_batch=files_per_batch)
    ingest.run("2025-02-01 00:00:00")
    assert {r[0]: r[1] for r in ingest.bronze().groupBy("source_file").count().collect()} \
        == {"2025/01/whole.parquet": 20_000}
    listed = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_dir}/tables/unreadable")
    assert sorted(r.file_path for r in listed.collect()) \
        == ["2025/01/early.parquet", "2025/01/late.parquet"]
    assert ingest.run("2025-03-01 00:00:00")["rows_added"] == 0


def test_silver_never_reads_a_failed_attempt(spark, tmp_dir, monkeypatch):
    land, tables = f"{tmp_dir}/landing", f"{tmp_dir}/tables"
    write = BronzeIngest._write_part

    def silver():
        load = SilverLoad(spark, f"{tables}/bronze", f"{tmp_dir}/silver", audit_root=f"{tables}/audit",
                          schema=BronzeIngest(spark, land, tables).table_schema(),
                          order=[F.col("_commit_version"), F.col("source_file")])
        load.run()
        return sorted((r.id, r.salary, r.bronze_version) for r in load.silver().collect())

    def stop_before_audit(self, df, table, version):
        if table == "audit":
            raise RuntimeError("stopped for the test")
        write(self, df, table, version)

    _write(land, "customer/2024/07/part-0.parquet", [_person(1), _person(2)], 1e9)
    BronzeIngest(spark, land, tables).run("2024-08-01 00:00:00")
    assert silver() == [(1, 100, 1), (2, 100, 1)]
    _write(land, "customer/2024/08/part-0.parquet", [_person(1, 300), _person(3)], 1e9 + 10)
    with monkeypatch.context() as patched:
        patched.setattr(BronzeIngest, "_write_part", stop_before_audit)
        with pytest.raises(Exception, match="stopped for the test"):
            BronzeIngest(spark, land, tables).run("2024-09-01 00:00:00")
    assert len([f for f in os.listdir(f"{tables}/bronze/_commit_version=2") if f.endswith(".parquet")]) > 0
    assert silver() == [(1, 100, 1), (2, 100, 1)]
    BronzeIngest(spark, land, tables).run("2024-09-01 00:00:00")
    assert silver() == [(1, 300, 2), (2, 100, 1), (3, 100, 2)] == silver()


def test_csv_misfits_keep_their_raw_text(spark, tmp_dir):
    from sediment.sources.landing import land_with_misfits
    os.makedirs(f"{tmp_dir}/csv/extract=a%2Fb")
    # An extract made up for the test, with values that fit no declared type.
    with open(f"{tmp_dir}/csv/extract=a%2Fb/people.csv", "w", encoding="utf-8") as out:
        out.write("""id,first,middle,last,gender,birth,ssn,pay
1,Ann,,Lee,F,1990-01-02 03:04:05.5,1,12
2,"A ""B"", C",,Lee,F,02/01/1990,2,"1,200"
3,,,,,,,
x4, é ,,,,1990-13-01 00:00:00,,2147483648
5,,,,,1990-01-02,, 7
6,,,,,,,-5
""")
    schema = StructType([f for f in PERSON_SCHEMA.fields if f.name in PERSON_COLUMNS])
    found = land_with_misfits(spark, f"{tmp_dir}/csv", f"{tmp_dir}/out", schema, keep=("extract",))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("a/b", 2, "birthDate", "02/01/1990"), ("a/b", 2, "salary", "1,200"),
        ("a/b", None, "id", "x4"), ("a/b", None, "birthDate", "1990-13-01 00:00:00"),
        ("a/b", None, "salary", "2147483648"), ("a/b", 5, "birthDate", "1990-01-02"), ("a/b", 5, "salary", " 7")], key=repr)
    landed = {r.id: r for r in spark.read.parquet(f"{tmp_dir}/out/rows").where("id is not null").collect()}
    assert len(landed) == 5 and landed[1].salary == 12 and landed[1].birthDate.microsecond == 500_000
    assert landed[2].firstName == 'A "B", C' and landed[3].firstName is None and landed[6].salary == -5


def _marker_stage(spark) -> int:
    """Id of a one-task stage run now; stage ids count upwards."""
    sc, group = spark.sparkContext, f"marker-{uuid.uuid4().hex}"
    sc.setJobGroup(group, "marker")
    sc.parallelize([1], 1).count()
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    return max(tracker.getJobInfo(tracker.getJobIdsForGroup(group)[0]).stageIds)


def test_bronze_run_looks_up_many_files_with_few_tasks(spark, tmp_dir):
    files = 4 * spark.sparkContext.defaultParallelism + 20
    spark.range(0, files, 1, files).write.parquet(f"{tmp_dir}/landing/customer/2025/01")
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    first = _marker_stage(spark)
    ingest = BronzeIngest(spark, f"{tmp_dir}/landing", f"{tmp_dir}/tables")
    assert ingest.run("2025-02-01 00:00:00") == {"versions_added": 1, "rows_added": files}
    stages = [spark.sparkContext.statusTracker().getStageInfo(i) for i in range(first + 1, _marker_stage(spark))]
    assert max(s.numTasks for s in stages if s) < files - 10
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
