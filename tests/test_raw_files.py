"""Landed files with other column types and damaged files, against a plain
read of each file by itself."""

from __future__ import annotations

import io
import json
import os
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sediment.plans import raw_files
from sediment.sources.file_contents import conform, read_rows, with_readable
from sediment.sources.landing import PERSON_SCHEMA


def _value(name, value):
    """(value, misfit text) of one stored value."""
    if name == "salary" and value is not None:
        whole = re.fullmatch(r"[+-]?\d+", str(value))
        fits = whole and -2**31 <= int(value) < 2**31
        return (int(value), None) if fits else (None, str(value))
    if name == "birthDate" and isinstance(value, str):
        try:
            return datetime.strptime(value, "%Y-%m-%d %H:%M:%S"), None
        except ValueError:
            return None, value
    return value, None


def _expected(path):
    rows, unreadable = [], []
    for rec in pq.read_table(f"{path}/raw_files.parquet").to_pylist():
        name = rec["file_path"].rsplit("/", 1)[-1]
        if not name.endswith(".parquet") or name[0] in "_." or rec["arrived_at"] >= datetime(2025, 9, 1):
            continue
        if not rec["content"]:
            continue
        try:
            people = pq.read_table(io.BytesIO(rec["content"])).to_pylist()
        except (pa.ArrowException, OSError):
            at = rec["arrived_at"]
            run = datetime(at.year + at.month // 12, at.month % 12 + 1, 1)
            unreadable.append((rec["file_path"], max(run, datetime(2024, 8, 1)), len(rec["content"])))
            continue
        for person in people:
            pairs = {c: _value(c, person.get(c)) for c in raw_files.WITH_EMAIL.fieldNames()}
            misfits = {c: text for c, (_, text) in pairs.items() if text is not None}
            if person["id"] is not None:
                rows.append((*[v for v, _ in pairs.values()], misfits or None, rec["file_path"]))
    return rows, unreadable


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mixed_types_and_unreadable_files(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows, unreadable = _expected(path)
    got = [(*r[:9], json.loads(r[9]) if r[9] else None, r[10])
           for r in raw_files.bronze_mixed_type_ingest(spark, path).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)
    assert sorted(tuple(r) for r in raw_files.bronze_unreadable_files(spark, path).collect()) \
        == sorted(unreadable)
    assert unreadable and any(r[9] for r in rows)
    rescued = raw_files.bronze_rescue_values(spark, path)
    assert rescued.where("id is not null").count() == sum(r[9] is not None for r in rows)


def test_damaged_and_odd_files(spark):
    # Made-up files: types that do not fit, and one byte range overwritten.
    def content(**columns):
        out = io.BytesIO()
        pq.write_table(pa.table(columns), out, write_page_checksum=True)
        return out.getvalue()

    odd = content(id=pa.array([1, 2, 3]), salary=pa.array(["7", "7.5", None]), extra=pa.array([1, 2, 3]))
    whole = content(id=pa.array(range(5000)))
    damaged = whole[:200] + b"\xff" * 40 + whole[240:]
    files = spark.createDataFrame(
        [("odd", bytearray(odd)), ("damaged", bytearray(damaged)), ("empty", bytearray())],
        "file_path string, content binary")
    assert {r.file_path: r.readable for r in with_readable(files).collect()} \
        == {"odd": True, "damaged": False, "empty": True}
    rows = conform(read_rows(files, PERSON_SCHEMA), PERSON_SCHEMA).orderBy("id").collect()
    assert [(r.id, r.salary, r._rescued_data) for r in rows] \
        == [(1, 7, None), (2, None, '{"salary":"7.5"}'), (3, None, None)]
