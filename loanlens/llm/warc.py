"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own, and every bundle ends in a seek table
of its frames, in a skippable frame that plain Zstandard readers pass over. The index maps each
record to its bundle, frame and offset within the frame, so one record costs one frame to read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.scratch import new_folder
from loanlens.sources.tables import read_source

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 20           # uncompressed
BUNDLE_BYTES = 256 << 20        # compressed
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, bundle string, frame int, offset long, length long"


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` (hex SHA-1 of the payload) and ``refers_to``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the largest ``page_id``
    stands for all, and the others refer to it. Null payloads are empty ones. Repeated rows stay.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Payloads stay out of the comparison, so that equal ones don't all travel to the same task.
    long = pages.where(F.octet_length("html") >= min_bytes).select("page_id", "digest")
    repeated = long.groupBy("digest").agg(F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    page = F.struct("page_id", "digest").alias("page")          # null ids match each other in it
    revisits = (long.join(repeated, "digest").where("page_id IS NULL OR page_id < largest")
                .select(page, F.col("largest").alias("refers_to")).distinct())
    return pages.withColumn("page", page).join(revisits, "page", "left").select("page_id", "url", "html", "digest", "refers_to")


def _shared_folder(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme, as Spark resolves it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _open_storage(uri: str):
    """File system and path of a folder or file in any storage that Arrow supports."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", uri)))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """One archive file, written frame by frame."""

    def __init__(self, path: str):
        import zstandard

        files, at = _open_storage(path)
        self.path, self.size, self.frames = path, 0, []
        self._out, self._compress = files.open_output_stream(at, compression=None), zstandard.ZstdCompressor(level=3).compress

    def add(self, frame: bytes) -> None:
        packed = self._compress(frame)
        self._out.write(packed)
        self.frames.append((len(packed), len(frame)))
        self.size += len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._out.close()


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES,
                  bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a record per row of :func:`mark_revisits` below ``folder``; return the stored index.

    ``folder`` must be shared by all executors. Every task attempt writes bundles under names of its
    own, and the index lists those of the attempts that Spark committed, so a lost executor or a
    repeated task leaves at most files that nothing refers to.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = _shared_folder(pages.sparkSession, folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = _open_storage(folder)
        files.create_dir(at, recursive=True)
        name = f"{folder}/pages-{TaskContext.get().taskAttemptId()}"
        bundle, n, frame, rows = None, 0, bytearray(), []

        def flush() -> pa.RecordBatch:
            bundle.add(bytes(frame))
            out = [(page_id, bundle.path, len(bundle.frames) - 1, offset, size) for page_id, offset, size in rows]
            frame.clear()
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                names=["page_id", "bundle", "frame", "offset", "length"])

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")]
            for i in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (c[i].as_py() for c in columns)
                if bundle is None:
                    bundle, n = _Bundle(f"{name}-{n}.warc.zst"), n + 1
                record = _record(page_id, url, html.encode(), digest, refers_to, date)
                rows.append((page_id, len(frame), len(record)))
                frame += record
                if len(frame) >= frame_bytes:
                    yield flush()
                    if bundle.size >= bundle_bytes:
                        bundle.close()
                        bundle = None
        if rows:
            yield flush()
        if bundle is not None:
            bundle.close()

    pages.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def _frames(file) -> list[tuple[int, int, int]]:
    """Start, compressed and full size of each frame, from the seek table."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    file.seek(size - 9 - 8 * count)
    at, out = 0, []
    for packed, full in struct.iter_unpack("<II", file.read(8 * count)):
        out.append((at, packed, full))
        at += packed
    return out


def _unpack(file, frame: tuple[int, int, int]) -> bytes:
    import zstandard

    file.seek(frame[0])
    return zstandard.ZstdDecompressor().decompress(file.read(frame[1]), max_output_size=frame[2])


def _parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """A record's headers, its block and where the next record begins."""
    end = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    stop = end + 4 + int(headers["Content-Length"])
    return headers, data[end + 4:stop], stop + 4


def read_record(bundle: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record's headers and block, reading the seek table and a single frame."""
    files, at = _open_storage(bundle)
    with files.open_input_file(at) as file:
        return _parse(_unpack(file, _frames(file)[frame]), offset)[:2]


def read_bundles(index: DataFrame) -> DataFrame:
    """Read all records of the bundles in ``index`` back, one bundle per task.

    Length and digest of a response come from its payload, those of a revisit from its headers.
    """
    def id_of(value: str | None) -> int | None:
        return int(value[len(_ID) + 1:-1]) if value and value != f"<{_ID}>" else None

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch.column("bundle").to_pylist():
                files, path = _open_storage(bundle)
                with files.open_input_file(path) as file:
                    for frame in _frames(file):
                        data, at, rows = _unpack(file, frame), 0, []
                        while at < len(data):
                            headers, block, at = _parse(data, at)
                            http, payload = block.split(b"\r\n\r\n", 1)
                            kind = headers["WARC-Type"]
                            if kind == "response":
                                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                            else:
                                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                                digest = base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex()
                            rows.append((id_of(headers["WARC-Record-ID"]), size, digest, kind,
                                         id_of(headers.get("WARC-Refers-To"))))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*rows), (
                                pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                            names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages`` and describe the records as read back from the bundles."""
    pages = mark_revisits(read_source(spark, root, "pages"))
    return read_bundles(write_bundles(pages, new_folder(spark, "warc")))
