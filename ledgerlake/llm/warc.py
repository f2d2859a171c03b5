"""Web archives (WARC): a Spark data source to read them, and a writer that stores equal payloads once.

The reader plans partitions over files, reads a record's headers first, and tests pushed
filters on them.  Records that fail are skipped without reading their content, and so is
the payload if the requested schema leaves it out.

The writer stores a page as a ``response`` record with its HTTP headers.  Of pages with
equal payloads, the one with the least id is stored; the others become ``revisit`` records
that refer to it.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith
from pyspark.sql.types import StructType

from ledgerlake.session import computed_once, new_output_dir

SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
# Shorter payloads are stored every time: a reference would take as much space.
LEAST_SHARED_BYTES = 100
# Up to this many repeated payloads (about 100 bytes each) are sent to every executor; beyond it pages are joined by a shuffle.
BROADCAST_PAYLOADS = 500_000
RECORD_END = "\r\n\r\n"


def _header_lines(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the next blank line, by lower-case name; a folded line continues the last field."""
    fields: dict[str, str] = {}
    last = ""
    while (line := stream.readline()).strip(b"\r\n"):
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[0] in " \t" and last:
            fields[last] += " " + text.strip()
        elif ":" in text:
            last, value = text.split(":", 1)
            last = last.strip().lower()
            fields[last] = value.strip()
    return fields


def _passes(row: dict, filters: list[Filter]) -> bool:
    for f in filters:
        value = row[f.attribute[0]]
        if value is None:
            return False
        if isinstance(f, EqualTo) and value != f.value:
            return False
        if isinstance(f, In) and value not in f.value:
            return False
        if isinstance(f, StringStartsWith) and not value.startswith(f.value):
            return False
    return True


def read_records(stream: io.BufferedIOBase, columns: list[str], filters: list[Filter] = ()) -> Iterator[dict]:
    """The records of one archive that pass the filters, with the requested columns."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _header_lines(stream)
        left = int(fields.get("content-length", 0))
        row = {name: fields.get(header) for name, header in HEADERS.items()}
        if _passes(row, filters):
            if "payload" in columns or "payload_bytes" in columns:
                begin = stream.tell()
                http = _header_lines(stream) if "application/http" in fields.get("content-type", "") else {}
                left -= stream.tell() - begin
                row["payload_bytes"] = int(http.get("content-length", left))
                if "payload" in columns:
                    row["payload"] = None if row["record_type"] == "revisit" else stream.read(left)
                    left = 0 if row["record_type"] != "revisit" else left
            yield {name: row[name] for name in columns}
        stream.seek(left, io.SEEK_CUR)


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(paths)
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, path: str):
        self.schema = schema
        self.path = path
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]):
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """Whole files, small ones together, so that a partition holds about PARTITION_BYTES."""
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(path)
        files = [found] if found.type == fs.FileType.File else store.get_file_info(fs.FileSelector(path, recursive=True))
        groups: list[list[str]] = []
        room = 0
        for info in sorted(files, key=lambda i: i.path):
            if info.type != fs.FileType.File or info.base_name[0] in "._" or not info.size:
                continue
            if info.size > room:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(info.path)
            room -= info.size
        return [_Files(g) for g in groups] or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        columns = self.schema.names
        types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in columns])
        rows: list[dict] = []
        held = 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else io.BufferedReader(file, 1 << 20)
                for row in read_records(stream, columns, self.filters):
                    rows.append(row)
                    held += 500 + len(row.get("payload") or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """``spark.read.format("warc").schema(...).load(path)``; the schema picks columns of SCHEMA."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"])


def read_warc(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Records of the archives in a folder or file (also gzipped); all columns unless some are named.

    ``payload`` is null for revisit records; ``payload_bytes`` and ``payload_digest``
    describe the full payload of either kind.  Filters on header columns are pushed down,
    which this function turns on for the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    wanted = StructType([f for f in StructType.fromDDL(SCHEMA) if not columns or f.name in columns])
    return spark.read.format("warc").schema(wanted).load(path)


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to a new folder; record ids end with the page's id.

    A null page is an empty payload.  Payloads under LEAST_SHARED_BYTES are always stored.
    A page without an id is stored and never referred to.  A null URL leaves its header out.
    Repeated payloads are found from digests and ids, so pages themselves are read twice
    instead of being shuffled.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    shared = computed_once(rows.where((F.col("bytes") >= LEAST_SHARED_BYTES) & F.col("id").isNotNull())
                           .groupBy(F.unhex("digest").alias("key")).agg(F.min("id").alias("first"), F.max("id").alias("last"))
                           .where("first <> last").drop("last"))
    few = shared.count() <= BROADCAST_PAYLOADS
    rows = rows.join(F.broadcast(shared) if few else shared, F.unhex("digest") == F.col("key"), "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n"))
    content = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">"))),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length(content).cast("string")), F.lit("\r\n"), content)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", 100_000).text(path)


def run_warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page, then list the archives' records."""
    path = new_output_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    records = read_warc(spark, path, "record_type", "record_id", "refers_to", "payload_digest", "payload_bytes", "payload")
    number = lambda c: F.expr(f"try_cast(nullif(regexp_extract({c}, ':([0-9-]*)>', 1), '') as bigint)")
    stored = F.col("record_type") == "response"
    return records.select(number("record_id").alias("page_id"),
                          F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
                          F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
                          "record_type", number("refers_to").alias("refers_to"))
