"""WARC archives whose records are compressed one by one with a shared dictionary.

An archive starts with a skippable Zstandard frame that holds the dictionary, trained on
the archive's own first records.  Each record follows as a frame of its own, so a reader
can start at any record and small pages still compress well.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import persisted, read_table, with_row
from pulseboard.session import work_path

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records that a dictionary is trained on, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10
#: Record bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "archive string, records long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _label(value) -> str:
    return "" if value is None else str(value)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 is_revisit: bool) -> bytes:
    """A response record, or a revisit that keeps the payload's headers but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    target = " ".join((url or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {target}", f"WARC-Page-ID: {_label(page_id)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if is_revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To-Page-ID: {_label(refers_to)}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the records' own last bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class _Writer:
    """One archive file; records wait until the dictionary's sample is full."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.waiting: list[bytes] = []
        self.size = self.records = 0
        self.out = self.compressor = None

    def add(self, record: bytes) -> None:
        self.size += len(record)
        self.records += 1
        if self.compressor:
            self.out.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        if self.size >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        dictionary = train_dictionary([r[:SAMPLE_BYTES] for r in self.waiting])
        filesystem, path = _open(self.path)
        self.out = filesystem.open_output_stream(path, compression=None)
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for record in self.waiting:
            self.out.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> tuple[str, int]:
        if not self.compressor:
            self._start()
        self.out.close()
        return self.path, self.records


def read_archive(path: str) -> Iterator[bytes]:
    """The records of an archive in order, one in memory at a time."""
    filesystem, name = _open(path)
    with filesystem.open_input_stream(name, compression=None) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary frame")
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
        left = source.read(READ_BYTES)
        while left:
            frame, parts = decompressor.decompressobj(), []
            while True:
                parts.append(frame.decompress(left))
                if frame.eof:
                    break
                left = source.read(READ_BYTES)
                if not left:
                    raise ValueError(f"{path} ends within a record")
            left = frame.unused_data or source.read(READ_BYTES)
            yield b"".join(parts)


def parse_record(record: bytes) -> tuple:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)`` of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(x.split(b": ", 1) for x in http.split(b"\r\n")[1:])[b"Content-Length"])
    number = lambda key: int(fields[key]) if fields.get(key) else None
    return (number("WARC-Page-ID"), fields["WARC-Target-URI"], length, fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            fields["WARC-Type"], number("WARC-Refers-To-Page-ID"), payload)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return ``archive, records``.

    Of equal payloads of at least ``least_bytes`` the row with the largest page_id is the
    response and the others revisit it; of rows that repeat that page_id too, one is.  A
    null html is an empty payload, a null page_id or url an empty field; a null page_id sorts
    lowest.  Other columns are ignored, and an empty table writes no archive.  A task that
    runs again writes new files; only those of finished tasks are in the result.
    """
    rows = with_row(pages, F.col("page_id"), F.col("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    same = (rows.filter(F.octet_length("html") >= least_bytes).groupBy("digest")
            .agg(F.max(F.struct("page_id", "row")).alias("kept"), F.count(F.lit(1)).alias("copies"))
            .filter("copies > 1").select("digest", "kept"))
    marked = rows.join(same, "digest", "left").select(
        "page_id", "url", "html", F.coalesce(F.col("row") != F.col("kept.row"), F.lit(False)).alias("revisit"),
        F.col("kept.page_id").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, writer = [], None
        for batch in batches:
            for page_id, url, html, revisit, refers_to in zip(*(c for c in batch.columns), strict=True):
                writer = writer or _Writer(folder)
                writer.add(record_bytes(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(),
                                        revisit.as_py()))
                if writer.size >= ARCHIVE_BYTES:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], ["archive", "records"])

    root, path = _open(folder)
    root.create_dir(path, recursive=True)
    return persisted(marked.mapInArrow(write, MANIFEST))


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the archives that ``manifest`` names, without the payloads."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = RECORD.replace(",", "").split(" ")[::2]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows = [parse_record(record)[:6] for record in read_archive(archive)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    archives = manifest.count()
    return manifest.repartition(max(archives, 1)).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archives back, and list each record."""
    manifest = write_archives(read_table(spark, base, "pages"), work_path(spark, "archives", fresh=True))
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
