"""Web archives in seekable Zstandard bundles.

Records are written in WARC form, grouped in frames that decompress
on their own. A table at a bundle's end lists the frames' sizes (the published
seekable format, which every Zstandard reader skips). An index maps each record to its
bundle, frame and offset in the frame, so one record costs one frame to read.

Tasks write bundles straight to a folder that all executors share, under new names. Only
bundles in the index count, so what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_table, saved
from halfstar.session import shared_dir, sized

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28
READ_BYTES = 1 << 26  # of records, for a task that reads archives
# The seekable format's marks: the skippable frame that holds the table, and the table's last four bytes.
TABLE_MARK, FOOTER_MARK = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "id long, bundle string, frame int, offset long, length long"
RECORD = "id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record_bytes(id_: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{'' if id_ is None else id_}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple:
    """(id, payload_bytes, payload_digest, record_type, refers_to, payload) of a record; raises if its payload is damaged."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:record:").rstrip(">")) else None
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return number("WARC-Record-ID"), size, digest, kind, number("WARC-Refers-To"), payload if kind == "response" else None


class BundleWriter:
    """Writes records to one bundle and notes where each went."""

    def __init__(self, folder: str):
        store, path = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.name.rpartition('/')[2]}", compression=None)
        self.packer = zstandard.ZstdCompressor()
        self.frame, self.frames, self.size, self.index = bytearray(), [], 0, []

    def add(self, id_: int | None, record: bytes) -> None:
        self.index.append((id_, self.name, len(self.frames), len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.frame:
            packed = self.packer.compress(bytes(self.frame))
            self.out.write(packed)
            self.frames.append(struct.pack("<II", len(packed), len(self.frame)))
            self.size += len(packed)
            self.frame.clear()

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0, FOOTER_MARK)
        self.out.write(struct.pack("<II", TABLE_MARK, len(table)) + table)
        self.out.close()
        names = [part.split()[0] for part in INDEX.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*self.index), kinds)], names=names)


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, name: str):
        store, path = pa.fs.FileSystem.from_uri(name)
        self.file = store.open_input_file(path)
        size = self.file.size()
        frames, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != FOOTER_MARK:
            raise ValueError(f"{name} has no seek table")
        self.frames, start = [], 0
        for packed, plain in struct.iter_unpack("<II", self.file.read_at(8 * frames, size - 9 - 8 * frames)):
            self.frames.append((start, packed, plain))
            start += packed

    def read(self, frame: int) -> bytes:
        start, packed, plain = self.frames[frame]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=plain)


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the rows (id, url, payload binary, refers_to) to bundles in ``folder`` and return the index of all records."""

    def write(batches):
        bundle = None
        for batch in batches:
            for id_, url, payload, refers_to in zip(*(batch[c].to_pylist() for c in ("id", "url", "payload", "refers_to"))):
                bundle = bundle or BundleWriter(folder)
                bundle.add(id_, record_bytes(id_, url, payload or b"", refers_to, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return saved(records.select("id", "url", "payload", "refers_to").mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, with their payloads; each frame is read once.

    The frames are dealt to as many tasks as the records' bytes need. The index itself is too small to tell.
    """
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES + 1

    def read(batches):
        name = at = None
        for batch in batches:
            rows = []
            for _, bundle, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != name:
                    reader, name, at = BundleReader(bundle), bundle, None
                if frame != at:
                    content, at = reader.read(frame), frame
                rows.append(read_record(content[offset : offset + length]))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names=[p.split()[0] for p in RECORD.split(", ")])

    return index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, RECORD)


def with_first_copy(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add refers_to: the smallest id with the same payload, for other ids and payloads of at least ``least_bytes``; else null.

    Rows that repeat the smallest id are all responses. A row without an id may refer to another, but none to it.
    """
    digest = F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256))
    copied = pages.groupBy(digest.alias("same")).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and same is not null and first is not null")
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    return pages.join(sized(copied.drop("n")).for_join(), digest == F.col("same"), "left").select("id", "url", "payload", refers.alias("refers_to"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to an archive, a repeated payload as a revisit of the first, and list what the archives hold."""
    pages = read_table(spark, data_dir, "pages")
    pages = pages.select(F.col("page_id").alias("id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    folder = f"{shared_dir(spark)}/halfstar-llm/archives-{uuid.uuid4().hex}"
    found = read_archives(write_archives(with_first_copy(pages), folder))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
