"""Write pages as WARC records in seekable Zstandard archives, and read them back by frame.

Records are grouped into frames that decompress on their own. Each archive ends with a skippable
frame that lists all frame sizes (the seekable Zstandard format), so any Zstandard tool can read the
file whole, and a reader can fetch one frame. The index returned by the writer maps every record to
its archive, frame and offset within the frame.

A task names its files after itself and its attempt. Only the index decides which files count, so a
repeated task leaves at most unlisted files behind.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from harmonia.llm.tables import stored, with_extremes

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = ("record_id long, record_type string, archive string, frame long, frame_offset long, frame_bytes long, "
         "record_offset long, record_bytes long")
PARSED = "record_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"
URN = "urn:record:"


class Archive:
    """One seekable Zstandard file under construction."""

    def __init__(self, path: str, frame_bytes: int) -> None:
        files, name = pafs.FileSystem.from_uri(path)
        self.path, self.frame_bytes = path, frame_bytes
        self.out, self.at, self.frames, self.open, self.rows = files.open_output_stream(name, compression=None), 0, [], [], []
        self.zstd = zstandard.ZstdCompressor(level=3)

    def add(self, record_id: int | None, kind: str, record: bytes) -> Iterator[tuple]:
        """Add a record; if that fills the frame, give its index rows."""
        self.rows.append([record_id, kind, sum(map(len, self.open)), len(record)])
        self.open.append(record)
        if sum(map(len, self.open)) >= self.frame_bytes:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        """Close the frame and give the index rows of its records."""
        if self.open:
            data = b"".join(self.open)
            packed = self.zstd.compress(data)
            self.out.write(packed)
            for record_id, kind, offset, size in self.rows:
                yield record_id, kind, self.path, len(self.frames), self.at, len(packed), offset, size
            self.frames.append((len(packed), len(data)))
            self.at += len(packed)
            self.open, self.rows = [], []

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


def seek_table(path: str) -> list[tuple[int, int, int]]:
    """(offset, compressed bytes, bytes) of every frame, read from an archive's last frame."""
    files, name = pafs.FileSystem.from_uri(path)
    with files.open_input_file(name) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = list(struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)))
    starts = [0]
    for packed, _ in sizes:
        starts.append(starts[-1] + packed)
    return [(at, *pair) for at, pair in zip(starts, sizes)]


def warc_record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that names the response instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{URN}{'' if record_id is None else record_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{URN}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: memoryview) -> tuple:
    """The fields of PARSED. A response's digest is computed anew from its payload."""
    raw = bytes(data)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda value: int(value[len(URN) + 1: -1]) if value and len(value) > len(URN) + 2 else None
    kind, size = fields["WARC-Type"], int(http.rpartition(b"Content-Length: ")[2])
    digest = hashlib.sha256(payload).hexdigest() if kind == "response" else fields["WARC-Payload-Digest"].partition(":")[2]
    return (number(fields["WARC-Record-ID"]), kind, number(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"), size, digest,
            payload if kind == "response" else None)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_revisit: int = 100, frame_bytes: int = 1 << 20, archive_bytes: int = 256 << 20) -> DataFrame:
    """Write every page to archives in ``folder``, a URI all executors reach, and return the index.

    Of pages with equal payloads of at least ``least_revisit`` bytes, that with the least id is
    stored and the others refer to it. A NULL payload is empty. A page without an id is stored in
    full and read back without one. Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = rows.where((F.octet_length("payload") >= least_revisit) & F.col("id").isNotNull()).select("id", "digest")
    revisits = with_extremes(large, "digest", "id").where("id != least").select("id", "digest", F.col("least").alias("refers_to")).distinct()
    typed = [pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 5]
    names = [field.split()[0] for field in INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, archive = TaskContext.get(), 0, None
        for batch in batches:
            out = []
            for record_id, url, text, digest, refers_to in zip(*(batch.column(i) for i in range(5))):
                if archive is None:
                    archive = Archive(f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}-{made:04d}.warc.zst", frame_bytes)
                    made += 1
                refers = refers_to.as_py()
                record = warc_record(record_id.as_py(), url.as_py(), text.as_buffer().to_pybytes(), digest.as_py(), refers, date)
                out += archive.add(record_id.as_py(), "response" if refers is None else "revisit", record)
                if archive.at >= archive_bytes:
                    out += archive.end_frame()
                    archive.close()
                    archive = None
            if out:
                yield _batch(out, names, typed)
        if archive is not None:
            if out := list(archive.end_frame()):
                yield _batch(out, names, typed)
            archive.close()

    files, name = pafs.FileSystem.from_uri(folder)
    files.create_dir(name, recursive=True)
    return stored(rows.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "digest", "refers_to").mapInArrow(run, INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the archives in an index, frame by frame, as the columns of PARSED."""
    frames = index.groupBy("archive", "frame_offset", "frame_bytes").agg(F.sort_array(F.collect_list(F.struct("record_offset", "record_bytes"))).alias("records"))
    names = [field.split()[0] for field in PARSED.split(", ")]
    typed = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdDecompressor()
        for batch in batches:
            for path, offset, size, records in zip(*(batch.column(i) for i in range(4))):
                files, name = pafs.FileSystem.from_uri(path.as_py())
                with files.open_input_file(name) as file:
                    data = memoryview(zstd.decompress(file.read_at(size.as_py(), offset.as_py())))
                yield _batch([parse_record(data[r["record_offset"]: r["record_offset"] + r["record_bytes"]]) for r in records.as_py()], names, typed)

    return frames.mapInArrow(run, PARSED)
