"""Packing tokenised documents into fixed-length training sequences in bounded space.

Each input partition is packed as a stream. It keeps ``open_windows`` unfinished sequences and puts
each document's tokens into the one with the smallest sufficient gap. If none is large enough, the
fullest one is topped up with the first of these tokens and emitted. So all sequences that a partition
emits are full, and at its end only the open ones are left over. These leftovers are laid end to end
across all partitions and cut at every full length, so that of the whole corpus only the last sequence
needs padding.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.common import read_corpus, slices, stored

LENGTH = 2048
OPEN_WINDOWS = 16
END_ID = 1
CACHED_SEGMENTS = 300_000

#: How byte-level BPE tokenizers cut a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ID_BYTES = 4
_PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
           "window bigint, offset bigint, part int, rest_offset bigint, ids binary")
_SPACE_BEFORE_SPACE = re.compile(r"\s ")
_BREAK = re.compile(r"(?<=\S) ")
_MUCH_SPACE = re.compile(r"\s{1000}")


class SegmentTokenizer:
    """Token ids of whole texts from a byte-level BPE tokenizer file, remembering repeated words.

    Such a tokenizer never merges across a space that follows a non-space, so a text may be cut
    there and each segment encoded on its own. The vocabulary's ids are its merge ranks, which lets
    tiktoken encode the segments, four times as fast as the library that the file belongs to. Only
    texts with a special token's string are left to that library, and segments with much white space at
    once, which tiktoken can't take.
    """

    def __init__(self, path: str, cached: int = CACHED_SEGMENTS):
        self.tokenizer = Tokenizer.from_file(path)
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        # Each byte is written as one visible character: itself, or the next one from 256 up.
        shown = [b for b in range(33, 256) if chr(b).isprintable()]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte.__getitem__, token)): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
        self.fast = tiktoken.Encoding("segments", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.cached, self.known, self.held = cached, {}, 0

    def encode(self, text: str) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers."""
        if self.special.search(text):
            return self._encode_slowly(text)
        # Every segment but the first begins with the space that it was cut at.
        first, *segments = _BREAK.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")
        known = self.known
        if len(known) > self.cached or self.held > 16 * self.cached:
            known.clear()
            self.held = 0
        for segment in segments:
            if segment not in known:
                self.held += len(segment)
                known[segment] = self._encode_segment(" " + segment)
        return self._encode_segment(first) + b"".join(map(known.__getitem__, segments))

    def _encode_segment(self, segment: str) -> bytes:
        if _MUCH_SPACE.search(segment):
            return self._encode_slowly(segment)
        return array("I", self.fast.encode_ordinary(segment)).tobytes()

    def _encode_slowly(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class OpenWindows:
    """The unfinished sequences of one partition. Pieces are (document, start, ids, offset)."""

    def __init__(self, length: int, count: int):
        self.length, self.count = length, count
        self.open: list[list] = []  # [tokens in it, pieces]

    def add(self, doc: int, ids: bytes) -> list[list]:
        """Place a document's ids; returns the pieces of each sequence that became full."""
        full, start, total = [], 0, len(ids) // _ID_BYTES
        while total - start >= self.length:
            full.append([(doc, start, ids[start * _ID_BYTES:(start + self.length) * _ID_BYTES], 0)])
            start += self.length
        while start < total:
            need = total - start
            fitting = [w for w in self.open if self.length - w[0] >= need]
            if fitting:
                window = max(fitting, key=lambda w: w[0])
            elif len(self.open) < self.count:
                self.open.append(window := [0, []])
            else:
                window = max(self.open, key=lambda w: w[0])
            take = min(need, self.length - window[0])
            window[1].append((doc, start, ids[start * _ID_BYTES:(start + take) * _ID_BYTES], window[0]))
            window[0] += take
            start += take
            if window[0] == self.length:
                full.append(window[1])
                self.open = [w for w in self.open if w is not window]
        return full


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([(name, {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
                        for name, kind in (column.split() for column in _PIECES.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = LENGTH, open_windows: int = OPEN_WINDOWS, with_ids: bool = True) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset`` and, ``with_ids``, the piece's ``ids`` (little-endian unsigned
    32-bit integers).

    A document's tokens are its ids by the tokenizer file ``tokenizer`` and an end token, so null and
    empty texts have one token. Rows with a null or repeated id are packed like all others. All
    sequences but one are full. An empty table gives an empty result. Other columns are ignored.
    """
    def stream(batches):
        part, done = TaskContext.get().partitionId(), 0
        encoder, windows = SegmentTokenizer(tokenizer), OpenWindows(length, open_windows)

        def row(piece, window, rest=None):
            (doc, n), start, ids, offset = piece
            keep = ids if with_ids or rest is not None else None
            return (doc, start, len(ids) // _ID_BYTES, zlib.crc32(ids), n, (part << 32) + window, offset,
                    part if rest is not None else None, rest, keep)

        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + END_ID.to_bytes(_ID_BYTES, "little")
                for pieces in windows.add((doc, len(ids) // _ID_BYTES), ids):
                    rows += [row(piece, done) for piece in pieces]
                    done += 1
            if rows:
                yield _pieces(rows)
        rows, rest = [], 0
        for _, pieces in windows.open:
            for piece in pieces:
                rows.append(row(piece, done, rest))
                rest += len(piece[2]) // _ID_BYTES
        if rows:
            yield _pieces(rows)

    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    packed = stored(texts.mapInArrow(stream, _PIECES), "packed")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    columns += ["ids"] * with_ids
    full = packed.where("part is null").withColumnRenamed("window", "sequence_id").select(columns)
    return full.unionByName(_merge_leftovers(packed.where("part is not null"), length).select(columns))


def _merge_leftovers(rest: DataFrame, length: int) -> DataFrame:
    """The open sequences of all partitions as full ones, cut where a sequence ends."""
    # One row for each partition, however many documents there are.
    totals = rest.groupBy("part").agg(F.sum("length").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = rest.join(F.broadcast(starts), "part").withColumn("at", F.expr("base + rest_offset"))
    cut = placed.withColumn("seq", F.explode(F.expr(
        f"sequence(at div {length}, (at + length - 1) div {length})")))
    cut = cut.withColumn("from", F.expr(f"greatest(at, seq * {length})")).withColumn(
        "size", F.expr(f"least(at + length, (seq + 1) * {length}) - from"))
    ids = F.expr(f"substring(ids, cast((from - at) * {_ID_BYTES} + 1 as int), cast(size * {_ID_BYTES} as int))")
    return cut.select(
        "doc_id", (F.col("start") + F.col("from") - F.col("at")).alias("start"), F.col("size").alias("length"),
        F.crc32(ids).alias("ids_crc32"), "doc_tokens",
        # Partitions number their own sequences from zero up; these count down from minus one.
        (-1 - F.col("seq")).alias("sequence_id"), (F.col("from") - F.col("seq") * length).alias("offset"),
        ids.alias("ids"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    docs = read_corpus(spark, base_dir, "documents", "doc_id", "text")
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False)
