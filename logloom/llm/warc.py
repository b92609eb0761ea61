"""Web pages as WARC records in seekable Zstandard bundles.

Each task writes its pages to bundles of its own. Records are grouped into frames that decompress on
their own, and a bundle ends with a seek table, in the Zstandard seekable format, of all frames' sizes.
An index maps each record to its bundle, its frame and its place in the decompressed frame, so reading a
record takes one frame. Pages with an equal payload are stored once; the others' records refer to it.

Bundles are written with pyarrow's file systems, so their folder must be one that these can open on all
executors. An attempt that is lost may leave a bundle behind, but the index names only whole ones.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import broadcast_if_small, read_corpus, slices, stored, utf8
from logloom.session import run_dir

#: Payloads from this size on are stored once.
MIN_SHARED_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
CAPTURED = "1970-01-01T00:00:00Z"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id bigint, bundle string, frame int, offset int, length int"
_RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
            "refers_to bigint, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """A page as a WARC record: a response, or a revisit of the page whose payload is the same."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": captured,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in head.items() if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page(urn: str | None) -> int | None:
    number = (urn or "None")[10:-1]
    return int(number) if number.lstrip("-").isdigit() else None


def parse(data: bytes) -> tuple:
    """``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload`` of a record."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kept = fields["WARC-Type"] == "response"
    if kept and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    url = url and re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url)
    return (_page(fields["WARC-Record-ID"]), url, size, digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
            payload if kept else None)


class BundleWriter:
    """Writes records to bundles in ``folder``; returns an index row for each."""

    def __init__(self, folder: str, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.frame_bytes, self.bundle_bytes = frame_bytes, bundle_bytes
        self.out, self.frame, self.sizes = None, bytearray(), []

    def add(self, page_id: int | None, data: bytes) -> tuple:
        if self.out is None:
            self.name, self.sizes = f"{uuid.uuid4().hex}.warc.zst", []
            self.out = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        place = (page_id, self.name, len(self.sizes), len(self.frame), len(data))
        self.frame += data
        if len(self.frame) >= self.frame_bytes:
            self._end_frame()
            if sum(size for size, _ in self.sizes) >= self.bundle_bytes:
                self.close()
        return place

    def _end_frame(self) -> None:
        if self.frame:
            packed = zstandard.ZstdCompressor().compress(bytes(self.frame))
            self.out.write(packed)
            self.sizes.append((len(packed), len(self.frame)))
            self.frame.clear()

    def close(self) -> None:
        """End the bundle, if one is open, with its seek table."""
        if self.out is None:
            return
        self._end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()
        self.out = None


class BundleReader:
    """A bundle's frames, found by its seek table."""

    def __init__(self, folder: str, name: str):
        files, path = fs.FileSystem.from_uri(folder)
        self.name, self.file, self.number = name, files.open_input_file(f"{path}/{name}"), -1
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"no seek table in {name}")
        entries = struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, _ in entries:
            self.frames.append((at, packed))
            at += packed

    def frame(self, number: int) -> bytes:
        """A frame's records; the last one asked for is kept."""
        if number != self.number:
            at, packed = self.frames[number]
            self.data, self.number = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at)), number
        return self.data


def revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages whose payload a page with a larger id has as well."""
    def digest(batches):
        for batch in slices(batches):
            payloads = utf8(batch.column(1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([hashlib.sha1(p).digest() for p in payloads], pa.binary()),
                pa.array(map(len, payloads), pa.int64())], names=["page_id", "digest", "n"])

    digests = stored(pages.select("page_id", "html").mapInArrow(digest, "page_id bigint, digest binary, n bigint")
                     .where(F.col("n") >= min_bytes), "payload-digests")
    shared = stored(digests.groupBy("digest", "n").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
                    .where("pages > 1").drop("pages"), "shared-payloads")
    found = digests.join(shared, ["digest", "n"]).where("page_id < refers_to")
    return stored(found.select("page_id", F.lower(F.hex("digest")).alias("digest"), "refers_to").distinct(), "revisits")


def write_bundles(pages: DataFrame, folder: str, min_bytes: int = MIN_SHARED_BYTES, frame_bytes: int = FRAME_BYTES,
                  bundle_bytes: int = BUNDLE_BYTES, captured: str = CAPTURED) -> DataFrame:
    """Write a record for each row of ``page_id, url, html`` and return the index of all records.

    ``folder`` must exist. Null pages count as empty and a null url is left out. Rows with a null id get a
    response record. Pages that share an id are told apart by their payloads. An empty table gives an empty
    index and no bundle. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    known = broadcast_if_small(revisits(rows, min_bytes)).withColumnRenamed("page_id", "__id")

    def write(batches):
        writer = BundleWriter(folder, frame_bytes, bundle_bytes)
        for batch in slices(batches):
            places = [writer.add(page_id, record(page_id, url, payload, refers_to, captured)) for page_id, url, payload, refers_to
                      in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)),
                             batch.column(3).to_pylist())]
            if places:
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*places), kinds)],
                                                 names=["page_id", "bundle", "frame", "offset", "length"])
        writer.close()

    same = (F.col("page_id") == F.col("__id")) & (F.sha1(F.coalesce("html", F.lit(""))) == F.col("digest"))
    marked = rows.join(known, same, "left").select("page_id", "url", "html", "refers_to")
    return stored(marked.mapInArrow(write, _INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The indexed records: ``page_id, url, payload_bytes, payload_digest`` (SHA-1), ``record_type,
    refers_to, payload``. A revisit's payload is null: it is in the record that it refers to.
    """
    def read(batches):
        bundle = None
        for batch in slices(batches, 200):
            found = []
            for name, frame, offset, length in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
                if bundle is None or bundle.name != name:
                    bundle = BundleReader(folder, name)
                fields = parse(bundle.frame(frame)[offset:offset + length])
                found.append(fields if with_payload else (*fields[:-1], None))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                                 names=[column.split()[0] for column in _RECORDS.split(", ")])

    near = index.repartition("bundle", F.floor(F.col("frame") / 16)).sortWithinPartitions("bundle", "frame", "offset")
    return near.mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and return what the archives' records say about them."""
    folder = run_dir(spark, "warc")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    index = write_bundles(read_corpus(spark, base_dir, "pages", "page_id", "url", "html"), folder)
    return read_records(index, folder, with_payload=False).drop("url", "payload")
