"""WARC archives with an index of byte ranges.

Tasks write gzip-compressed WARC files, one gzip member for each record, to a
shared folder.  For every record they return its place, URL and digest; these
rows are the index.  Reading starts from the index: the ranges of the selected
records are sorted, ranges that lie close together are fetched in one read, and
each record is unpacked on its own.

A task that is run again writes new files, and only files named in the index
are ever read, so a lost executor leaves unused files but no wrong records.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.session import scratch_root

_ID = "urn:x-page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("page_id long, url string, archive string, offset long, length long, "
         "payload_digest string, record_type string")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int,
           refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record.  A revisit keeps the HTTP headers and names the
    record that holds the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    target = quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record.  The digest is computed from the payload that
    was read where there is one, and a length that does not match fails."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response":
        if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = [fields.get(name, "").strip("<>").removeprefix(_ID)
              for name in ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (int(n) if n.lstrip("-").isdigit() else None for n in number)
    return {"page_id": page_id, "record_type": fields["WARC-Type"], "refers_to": refers_to,
            "payload_bytes": size, "payload_digest": digest,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def _writer(folder: str, archive_bytes: int, date: str):
    def written(batches):
        store, path = fs.FileSystem.from_uri(folder)
        out, offset, name = None, 0, ""
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, digest, refers_to in zip(*(c for c in batch.columns)):
                    payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                    if out is None:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out, offset = store.open_output_stream(f"{path}/{name}", compression=None), 0
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    data = packer.compress(record(
                        page_id.as_py(), url.as_py(), payload, digest.as_py(), len(payload),
                        refers_to.as_py(), date)) + packer.flush()
                    out.write(data)
                    rows.append((page_id.as_py(), url.as_py(), name, offset, len(data), digest.as_py(),
                                 "response" if refers_to.as_py() is None else "revisit"))
                    offset += len(data)
                    if offset >= archive_bytes:
                        out.close()
                        out = None
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows) if rows else [()] * 7,
                        (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(),
                         pa.string()))],
                    [c.split()[0] for c in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return written


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
          html_col: str = "html", shared_from: int = 100, archive_bytes: int = 256 << 20,
          date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page below ``folder`` and return the index.

    The payload is the page in UTF-8 (NULL: empty).  Of the pages with equal
    payloads of at least ``shared_from`` bytes, the one with the smallest id is
    stored and the others become revisits of it.  Pages with a NULL id are
    always stored.  ``date`` is the capture time given to the records.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html")) \
        .withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    # Written out, so Spark can split the join below where a digest is frequent.
    rows.where(F.octet_length("html") >= shared_from).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1") \
        .write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared").select("digest", "first")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/archives")
    rows.join(shared, "digest", "left") \
        .select("page_id", "url", "html", "digest",
                F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")) \
        .mapInArrow(_writer(f"{folder}/archives", archive_bytes, date), INDEX) \
        .write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _reader(folder: str, gap: int, most: int):
    def read(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows, k = batch.to_pylist(), 0
            while k < len(rows):
                first, end, n = rows[k], rows[k]["offset"] + rows[k]["length"], k + 1
                while n < len(rows) and rows[n]["archive"] == first["archive"] \
                        and end <= rows[n]["offset"] <= end + gap \
                        and rows[n]["offset"] + rows[n]["length"] - first["offset"] <= most:
                    end, n = rows[n]["offset"] + rows[n]["length"], n + 1
                with store.open_input_file(f"{path}/{first['archive']}") as archive:
                    data = archive.read_at(end - first["offset"], first["offset"])
                found = []
                for row in rows[k:n]:
                    start = row["offset"] - first["offset"]
                    fields = parse(zlib.decompress(data[start:start + row["length"]], 31))
                    found.append({**fields, "url": row["url"]})
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("payload", pa.binary())]))
                k = n

    return read


def read(index: DataFrame, folder: str, gap: int = 64 << 10, most: int = 8 << 20) -> DataFrame:
    """The records that ``index`` (or any selection of its rows) names.

    Ranges at most ``gap`` bytes apart are fetched in one read of at most
    ``most`` bytes (or one record).  A revisit has no payload of its own.
    """
    return index.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset") \
        .select("url", "archive", "offset", "length") \
        .mapInArrow(_reader(f"{folder}/archives", gap, most), RECORD)


def archive(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to a new archive and read every record back."""
    folder = folder or scratch_root(pages.sparkSession, "warc")
    return read(write(pages, folder), folder)
