"""Web archives: write pages, turn whole-file gzip archives into one gzip member per record, read them.

An archive compressed as a single gzip stream can only be read from its
start. ``normalise_archives`` inflates each one once, as a stream, writes every
record as a member of its own and an index with the offset of each member.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.joins import materialize
from platelens.llm.tables import broadcast_within

# Ends a header block and a record; also what Spark's text source is told to split records at.
BREAK = "\r\n\r\n"
PAGE_ID = "urn:x-page:"
GZIP_LEVEL = 6
BATCH_BYTES = 4 << 20
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
INDEX = "archive string, record_no long, offset long, length long, record_id string, record_type string, target_uri string"
RECORD = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32 without padding, as archives write it."""
    digits = F.sha1(payload)
    # Ten hex digits are eight base32 ones.
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", revisit_from_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to whole-file gzip archives in ``folder``.

    Among equal payloads of at least ``revisit_from_bytes`` bytes the smallest
    page id is a response and the others are revisits of it, without a payload.
    Null pages count as empty; a null URL is left out, and line breaks in one
    are percent-encoded. Each input partition becomes one archive.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), payload_digest(payload).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    repeated = materialize(rows.where(F.col("bytes") >= revisit_from_bytes).groupBy("digest")
                           .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
                           .select("digest", "first"))
    revisit = F.col("first") < F.col("page_id")
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes",
                    F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    fields = F.array_compact(F.array(
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE_ID}"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), uri),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{PAGE_ID}"), "first", F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block))))
    (rows.join(broadcast_within(repeated, 64), "digest", "left")
     .select(F.concat(F.array_join(fields, "\r\n"), F.lit(BREAK), block))
     .write.option("compression", "gzip").option("lineSep", BREAK).text(folder))


def _header(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, dict[str, str], bytes, bytes]]:
    """Put records together again from pieces split at ``BREAK``: archive, header, header bytes and block.

    A block is as long as its Content-Length says, wherever the pieces were split; what follows its separator
    begins the next record.
    """
    archive, head, parts, size, whole = None, None, [], 0, 0
    gap = BREAK.encode()
    for batch in batches:
        for file, piece in zip(batch.column("archive").to_pylist(), batch.column("piece").to_pylist(), strict=True):
            if file != archive:
                if head is not None:
                    raise ValueError(f"{archive} ends inside a record")
                archive, parts, size = file, [], 0
            parts += piece, gap
            size += len(piece) + len(gap)
            while head is None or size >= whole:
                data = b"".join(parts)
                if head is None:
                    head, _, rest = data.lstrip().partition(gap)
                    if not head:
                        head, parts, size = None, [], 0
                        break
                    fields = _header(head)
                    whole = int(fields["content-length"]) + len(gap)
                else:
                    block, rest = data[:whole - len(gap)], data[whole:]
                    if data[len(block):whole] != gap:
                        raise ValueError(f"{archive} has a record longer than its Content-Length")
                    yield archive, fields, head, block
                    head = None
                parts, size = [rest], len(rest)
    if head is not None:
        raise ValueError(f"{archive} ends inside a record")


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every archive in pieces; Spark inflates them and keeps each file's order in one task."""
    return (spark.read.option("lineSep", BREAK).text(folder)
            .select(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("archive"),
                    F.col("value").cast("binary").alias("piece")))


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``BATCH_BYTES``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 200 + len(row[schema.names[-1]] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _about(fields: dict[str, str]) -> dict[str, str | None]:
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri")}


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each record as a gzip member, with its place among all members of this task."""
    archive, number, offset = f"archive-{TaskContext.get().partitionId():05d}.warc.gz", 0, 0
    for _, fields, head, block in _records(batches):
        gap = BREAK.encode()
        member = gzip.compress(head + gap + block + gap, GZIP_LEVEL, mtime=0)
        if member[-1]:
            # Only records from 16 MiB on do not end in a zero byte; an empty member, which readers skip, does.
            member += EMPTY_MEMBER
        yield {"archive": archive, "record_no": number, "offset": offset, "length": len(member), **_about(fields),
               "member": member}
        number, offset = number + 1, offset + len(member)


MEMBER_SCHEMA = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in
                           (c.split() for c in INDEX.split(", "))] + [("member", pa.binary())])
RECORD_SCHEMA = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in
                           (c.split() for c in RECORD.split(", "))])


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip archives in ``source`` with one member per record, and index them.

    Archives go to ``target/archives``, the index to ``target/index``; the
    index is returned. ``target`` must not exist. Spark's own writer stores the
    members, so that any store it reaches will do and a lost task is repeated.
    A record that is cut off or longer than it says stops the job with the
    archive's name. No records give an empty index.
    """
    members = _pieces(spark, source).mapInArrow(
        lambda batches: _batched(_members(batches), MEMBER_SCHEMA), f"{INDEX}, member binary").persist(StorageLevel.DISK_ONLY)
    # The writer ends each row with the separator, which here is the member's own last byte.
    body = F.expr("substring(member, 1, length(member) - 1)").cast("string")
    members.select(body).write.option("lineSep", "\0").text(f"{target}/archives")
    members.drop("member").write.parquet(f"{target}/index")
    members.unpersist()
    files = spark._jvm.org.apache.hadoop.fs
    store = files.Path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in store.listStatus(files.Path(f"{target}/archives")):
        name = file.getPath().getName()
        if name.startswith("part-"):
            store.rename(file.getPath(), files.Path(f"{target}/archives/archive-{name[5:10]}.warc.gz"))
    return spark.read.parquet(f"{target}/index")


def _parse(archive: str, fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(BREAK.encode())
    given = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("warc-type") == "revisit":
        payload, digest, length = None, given, int(_header(http).get("content-length", 0))
    else:
        digest, length = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        if given not in (None, digest):
            raise ValueError(f"{fields.get('warc-record-id')} in {archive} does not match its digest")
    return {"archive": archive, **_about(fields), "refers_to": fields.get("warc-refers-to"), "payload_digest": digest,
            "payload_bytes": length, "payload": payload}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzip archives in ``folder``, of either kind, with digests checked against payloads."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched((_parse(archive, fields, block) for archive, fields, _, block in _records(batches)), RECORD_SCHEMA)

    return _pieces(spark, folder).mapInArrow(read, RECORD)


def fetch_records(spark: SparkSession, target: str, index: DataFrame) -> DataFrame:
    """Only the records in ``index``, rows of the index under ``target``, each inflated from its own offset."""
    wanted = index.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    files = (spark.read.format("binaryFile").load(f"{target}/archives")
             .select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content"))

    def cut(row: dict) -> Iterator[dict]:
        for place in row["places"]:
            record = gzip.decompress(row["content"][place["offset"]:place["offset"] + place["length"]])
            head, _, rest = record.partition(BREAK.encode())
            yield _parse(row["archive"], _header(head), rest[:-len(BREAK)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched((record for batch in batches for row in batch.to_pylist() for record in cut(row)), RECORD_SCHEMA)

    return files.join(wanted, "archive").mapInArrow(read, RECORD)


def new_archive_folder(root: str) -> str:
    """A folder name below ``root`` that no other run uses."""
    return f"{root.rstrip('/')}/archives-{uuid.uuid4().hex}"
