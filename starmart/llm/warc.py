"""Web archives (WARC): writing pages as records and reading them back selectively.

Records are written by Spark's text writer, one record per row, so archives
appear atomically on any file system that Spark can write. A page whose content
was already archived becomes a ``revisit`` record that names the ``response``
record holding it, and the payload is stored once.

``spark.read.format("warc")`` plans one partition per archive file, plain or
compressed (``.gz``). It parses a record's headers first. A record that fails
the pushed filters on type or headers is passed over by its stated length, and
its payload is not kept. A reader that needs no payload skips them all. Spark
pushes filters to such a source only where the session sets
``spark.sql.python.filterPushdown.enabled``; otherwise it filters by itself.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from starmart.llm.tables import attach_groups, checked_side, stored
from starmart.session import fresh_folder

# Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
# Records per archive file.
FILE_RECORDS = 10_000
_END = "\r\n\r\n"
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{name} string" for name in _HEADERS) + ", payload binary"
_SAME_PAYLOAD = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


class ArchiveFile(InputPartition):
    """One archive file of a scan."""

    def __init__(self, path: str):
        self.path = path


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class WarcReader(DataSourceReader):
    """Scans the archives of a folder, or one archive."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: dict[str, set] = {}

    def partitions(self) -> list[ArchiveFile]:
        system, folder = _open(self.path)
        found = system.get_file_info(folder)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(folder, recursive=True))
        scheme = self.path.split("://")[0] + "://" if "://" in self.path else "file://"
        host = self.path.split("://")[1].split("/")[0] if "://" in self.path else ""
        root = scheme + host if host and not folder.startswith(host) else scheme
        return [ArchiveFile(root + f.path) for f in files if f.is_file and f.size and not f.base_name.startswith(("_", "."))]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        system, path = _open(partition.path)
        with system.open_input_file(path) as stored_file:
            file = gzip.GzipFile(fileobj=stored_file) if path.endswith(".gz") else io.BufferedReader(stored_file, 1 << 20)
            while line := file.readline():
                if not line.strip():  # the line breaks behind a record
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"{partition.path}: expected a record, found {line[:40]!r}")
                headers = {}
                while line := file.readline().strip():
                    name, _, value = line.partition(b":")
                    headers[name.strip().lower().decode("latin-1")] = value.strip().decode(errors="replace")
                length = int(headers["content-length"])
                values = {name: headers.get(header.lower()) for name, header in _HEADERS.items()}
                wanted = all(values[name] in allowed for name, allowed in self.wanted.items())
                payload = None
                if wanted and self.with_payload:
                    payload = file.read(length)
                    if len(payload) < length:
                        raise ValueError(f"{partition.path}: the last record is cut short")
                else:
                    file.seek(length, io.SEEK_CUR)
                if wanted:
                    yield (*values.values(), payload)


class FilteringWarcReader(WarcReader):
    """Takes over equality and membership filters on headers."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if len(f.attribute) == 1 else None
            if name in _HEADERS and isinstance(f, (EqualTo, In)):
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (name in self.wanted and isinstance(f, IsNotNull)):
                yield f


class WarcSource(DataSource):
    """``warc``: options ``path``, ``payload`` (``false`` leaves the payload NULL) and ``pushdown``, as the session has it."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        kind = FilteringWarcReader if self.options.get("pushdown", "false").lower() == "true" else WarcReader
        return kind(self.options["path"], self.options.get("payload", "true").lower() == "true")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``: one string column per header, and the ``payload`` bytes."""
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc").option("pushdown", spark.conf.get(_PUSHDOWN, "false"))
    return reader.option("payload", str(with_payload).lower()).load(path)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archive records below ``path``.

    Of pages with equal content of at least ``MIN_SHARED_BYTES`` bytes, the one
    with the largest ``page_id`` is the response and the others revisit it. A
    NULL page is an empty one. Repeated rows with that same largest identifier
    are all responses.
    """
    html = F.coalesce("html", F.lit(""))
    digests = stored(
        pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("bytes")),
        "page-digests",
    )
    shared = (
        digests.where(F.col("bytes") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    revisits = attach_groups(digests, shared, "digest", "copies").where("page_id != holder OR (page_id IS NULL AND holder IS NOT NULL)")
    revisits = revisits.select(F.col("page_id").alias("__page"), F.col("digest").alias("__digest"), "holder").distinct()
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    # Only beyond the broadcast bound do the pages themselves have to be shuffled.
    rows = rows.join(checked_side(revisits), F.col("page_id").eqNullSafe(F.col("__page")) & (F.col("digest") == F.col("__digest")), "left")
    again = F.col("__digest").isNotNull()

    def header(name: str, value) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    body = F.when(again, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(again, header("WARC-Profile", F.lit(_SAME_PAYLOAD))).otherwise(""),
        F.when(again, header("WARC-Refers-To", F.format_string("<urn:page:%s>", F.col("holder").cast("string")))).otherwise(""),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("X-Payload-Length", F.octet_length("html")),
        F.lit("Content-Length: "),
        F.octet_length(body).cast("string"),
        F.lit(_END),
        body,
    )
    # A record ends with two line breaks, which the writer adds as its row separator.
    record_rows = rows.select(record.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", FILE_RECORDS)
    record_rows.text(path)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and list the records found there.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type`` and ``refers_to`` (the page that holds a revisit's payload).
    Digest and length are those of the full payload: for responses they are
    taken from the payload as read back, for revisits from their headers.
    """
    path = fresh_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    records = read_archives(pages.sparkSession, path)
    page = r"<urn:page:(.*)>"
    response = F.col("record_type") == "response"
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.regexp_extract("record_id", page, 1).try_cast(kind).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(~response, F.regexp_extract("refers_to", page, 1).try_cast(kind)).alias("refers_to"),
    )
