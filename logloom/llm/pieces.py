"""Encoding and decoding texts with a SentencePiece model of the BPE type.

Such a model merges the neighbouring pieces with the best-scored union until none is left. The same
result can be built from left to right: a sequence of pieces is the encoding exactly if every two
neighbours, merged again on their own, stay as they are. So the encoder takes the longest piece at
each position, which an Aho-Corasick automaton found for all positions at once, tries its shorter
prefixes when it doesn't go with the piece before, and steps back when none does. A bit field of the
positions that failed keeps it from trying them twice.
"""

from __future__ import annotations

import codecs
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logloom.llm.common import read_corpus, slices
from logloom.llm.packing import tokenizer_file

SPACE = "▁"  # stands for a space inside pieces
CACHED = 700_000

_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# The library turns every undecodable byte into one replacement character.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceEncoder:
    """A model's pieces, with encoding by backtracking."""

    def __init__(self, path: str, cached: int = CACHED):
        model = self.model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        if any(map(model.is_unused, ids)):
            raise ValueError(f"{path}: models with unused pieces are not supported")
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i)} | set(self.bytes.values())
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            self.finder.add_word(piece, (len(piece) - 1, piece))
        self.finder.make_automaton()
        self.texts = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.texts[model.unk_id()] = " ⁇ ".encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        self.spaced = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        # If no piece has a space after another character, texts can be cut there, and likewise after a
        # letter that no piece continues with a mark.
        self.cuts = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        tied = {m[0] for piece in self.ids for m in re.finditer(rf"\w(?=[^\w{SPACE}])", piece)}
        self.edge = re.compile(rf"(?<=[^\W{re.escape(''.join(sorted(tied)))}])(?=[^\w{SPACE}])")
        self.cached, self.known, self.pairs, self.shorter = cached, {}, {}, {}

    def merge(self, text: str) -> list[str]:
        """The encoding by its definition: merge the best-scored pair, the first of equals, until none is left."""
        parts = list(text)
        while True:
            scored = [(-self.scores[u], i) for i in range(len(parts) - 1) if (u := parts[i] + parts[i + 1]) in self.scores]
            if not scored:
                return parts
            at = min(scored)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart when their text is merged anew."""
        if len(self.pairs) > self.cached:
            self.pairs.clear()
        found = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return found

    def prefix(self, piece: str) -> str | None:
        """The next shorter piece that ``piece`` begins with; a single character always counts as one."""
        found = self.shorter.get(piece, piece)
        if found is piece:
            lengths = (n for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids)
            found = self.shorter[piece] = piece[:next(lengths, 0)] or None
        return found

    def split(self, text: str) -> list[str]:
        """The pieces of a text."""
        if not text:
            return []
        longest = list(text)
        for end, (back, piece) in self.finder.iter(text):
            longest[end - back] = piece  # later matches at a position are longer
        pairs, size = self.pairs, len(text)
        failed = 0  # bit i: no encoding goes on from position i
        pieces, at, piece = [""], 0, longest[0]
        while True:
            end = at + len(piece)
            before = pieces[-1]
            if not failed >> end & 1 and (not before or (
                    known if (known := pairs.get((before, piece))) is not None else self.compatible(before, piece))):
                pieces.append(piece)
                if end == size:
                    return pieces[1:]
                at, piece = end, longest[end]
            elif (shorter := self.prefix(piece)) is not None:
                piece = shorter
            else:
                failed |= 1 << at
                piece = pieces.pop()
                at -= len(piece)

    def part_ids(self, part: str) -> bytes:
        """The ids of a part of a text as 32-bit integers; characters without a piece become bytes."""
        pieces = self.split(part)
        ids = [*map(self.ids.get, pieces)]
        if None in ids:
            ids = [i for piece in pieces for i in ((self.ids[piece],) if piece in self.ids else self.missing(piece))]
        return array("i", ids).tobytes()

    def missing(self, character: str) -> list[int]:
        """The ids of a character that is no piece."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.model.unk_id()]

    def segment_ids(self, segment: str) -> bytes:
        """The ids of a part between two spaces, from its words' remembered ids."""
        found = []
        for part in self.edge.split(segment):
            if part not in self.known:
                self.known[part] = self.part_ids(part)
            found.append(self.known[part])
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        text = self.model.normalize(text) if text else ""
        if not self.cuts:
            return np.frombuffer(self.part_ids(text), np.int32)
        segments = _SEGMENT.findall(text) if SPACE * 2 in text else text.split(SPACE)
        if SPACE * 2 not in text:
            # Every segment but the first begins with the space that it was cut at.
            segments = [segments[0], *map(SPACE.__add__, segments[1:])]
        if len(self.known) > self.cached:
            self.known.clear()
        known = self.known
        for segment in set(segments):
            if segment not in known:
                known[segment] = self.segment_ids(segment)
        return np.frombuffer(b"".join(map(known.__getitem__, segments)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding put before it."""
        ids = ids.tolist()
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "each-byte")
        first = next((i for i in ids if self.texts[i]), None)
        return text[1:] if first in self.spaced else text


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process: Spark reuses workers, and with them the words they know."""
    return PieceEncoder(path)


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: ``doc_id, ids`` (array of int) and ``decoded``, the text that the ids decode to.

    ``model`` is a model file's path on the executors. Null texts count as empty and have no ids. Rows
    with a null or repeated id are encoded like all others. An empty table gives an empty result.
    Other columns are ignored.
    """
    def run(batches):
        encoder = _encoder(model)
        for batch in slices(batches, 200):
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                pa.array(map(encoder.decode, ids), pa.string()),
            ], names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of every document's ids, with digests of the ids and of the text they decode to."""
    encoded = encode(read_corpus(spark, base_dir, "documents", "doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
