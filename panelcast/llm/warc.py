"""WARC archives: writing, normalising to one gzip member per record, and reading by offset.

Many archives are one gzip stream from end to end, so a single record cannot be read
without inflating all that stands before it. The normaliser inflates such a file once,
writes every record as a gzip member of its own, and leaves an index of offsets beside it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, stored
from panelcast.session import new_run_dir

#: Smaller payloads are always stored, as a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20
END_OF_RECORD = b"\r\n\r\n"
INDEX_SCHEMA = "file string, offset long, length long"


# -- writing --------------------------------------------------------------------------
def _record(version_fields: list[Column], http_length: Column, body: Column) -> Column:
    """Text of a record without its final blank lines; the writer's line separator adds those."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    http_length.cast("string"), F.lit("\r\n\r\n"))
    length = F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *version_fields, length), F.lit("\r\n\r\n"), http, body)


def write_pages(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files, each a single stream.

    Of pages with equal payloads of at least ``least_revisit_bytes``, that with the
    largest id is a response and the others revisit it. Rows that repeat this id are all
    responses. A null html is an empty payload, a null url ``about:blank``.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20").alias("url"),
                        html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                        F.octet_length(html).alias("bytes"))
    held = stored(rows.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("held_by"), F.count("*").alias("n")).where("n > 1").drop("n"), f"{path}-held")
    rows = rows.join(held, "digest", "left")
    revisit = F.col("held_by").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("held_by"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.lit("WARC-Date: 2024-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("held_by")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
    ]
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    rows.select(_record(fields, F.col("bytes"), body).alias("value")).write.option("compression", "gzip").option(
        "lineSep", END_OF_RECORD.decode()).text(path)


# -- normalising ----------------------------------------------------------------------
def _header(stream: io.BufferedReader) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as bytes and as fields; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {line[:40]!r}")
    lines, fields = [line], {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
        lines.append(line)
    return b"".join([*lines, b"\r\n"]), fields


def split_stream(source, target) -> Iterator[tuple[int, int]]:
    """Copy the gzipped WARC file ``source`` to ``target`` with a gzip member for each record.

    Yields the offset and length of every member. The source is inflated once, and no
    more than a part of a record is in memory.
    """
    stream, offset = io.BufferedReader(gzip.GzipFile(fileobj=source), READ_BYTES), 0
    while (found := _header(stream)) is not None:
        header, fields = found
        packer, start = zlib.compressobj(6, zlib.DEFLATED, 31), offset
        offset += target.write(packer.compress(header))
        left = int(fields["content-length"])
        while left:
            block = stream.read(min(left, READ_BYTES))
            if not block:
                raise EOFError("the archive ends inside a record")
            left -= len(block)
            offset += target.write(packer.compress(block))
        offset += target.write(packer.compress(END_OF_RECORD) + packer.flush())
        yield start, offset - start


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzipped WARC files of folder ``source`` into ``target``, and return their index.

    Each file goes to one task, which writes ``<name>.warc.gz`` and beside it
    ``<name>.warc.gz.idx`` with a line of JSON for every record. Tasks write under a name
    of their own and rename at the end, so a repeated task leaves one whole file. The
    index has (file, offset, length).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    count = max(files.count(), 1)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                out_store, folder = fs.FileSystem.from_uri(target)
                out_store.create_dir(folder)
                final = f"{folder}/{name.rsplit('/', 1)[-1].split('.')[0]}.warc.gz"
                draft = f"{final}.{uuid.uuid4().hex}"
                with store.open_input_stream(name, compression=None) as raw, \
                        out_store.open_output_stream(draft, compression=None) as out, \
                        out_store.open_output_stream(f"{draft}.idx", compression=None) as index:
                    for offset, length in split_stream(raw, out):
                        index.write(json.dumps({"file": final, "offset": offset, "length": length}).encode() + b"\n")
                out_store.move(draft, final)
                out_store.move(f"{draft}.idx", f"{final}.idx")
                yield pa.RecordBatch.from_arrays([pa.array([final])], ["file"])

    files.repartition(count, "path").mapInArrow(rewrite, "file string").write.parquet(f"{target}-files")
    return spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", "*.warc.gz.idx").json(target)


# -- reading --------------------------------------------------------------------------
def read_records(index: DataFrame, folder: str, block_bytes: int = 16 << 20) -> DataFrame:
    """Read the records that ``index`` lists: record_id, record_type, url, refers_to, digest, http_bytes, payload.

    Tasks read stretches of about ``block_bytes`` of a file. ``http_bytes`` is the length
    of the full payload, which a revisit record does not hold.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, opened = fs.FileSystem.from_uri(folder)[0], {}
        for batch in batches:
            rows, size = [], 0
            for place in batch.to_pylist():
                if place["file"] not in opened:
                    opened.clear()
                    opened[place["file"]] = store.open_input_file(place["file"])
                member = gzip.decompress(opened[place["file"]].read_at(place["length"], place["offset"]))
                _, fields = found = _header(stream := io.BytesIO(member))
                block = member[stream.tell():len(member) - len(END_OF_RECORD)]
                head, _, payload = block.partition(b"\r\n\r\n")
                length = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if fields["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                rows.append((fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"],
                             fields.get("warc-refers-to"), digest, length, payload))
                size += len(payload)
                if size > READ_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    blocks = index.withColumn("block", F.floor(F.col("offset") / block_bytes))
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // block_bytes + 1
    return (blocks.repartition(tasks, "file", "block").sortWithinPartitions("file", "offset")
            .select("file", "offset", "length").mapInArrow(read, RECORD_SCHEMA))


RECORD_SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` to WARC files, normalise them, and read every record back by its offset."""
    run_dir = new_run_dir(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), f"{run_dir}/streams")
    index = normalise_archives(spark, f"{run_dir}/streams", f"{run_dir}/archives")
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return read_records(index, f"{run_dir}/archives").select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"), "url")
