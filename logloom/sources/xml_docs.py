"""Walking XML documents as events, on executors.

Spark's XML reader maps a fixed row tag to a schema; a generic depth-first walk of every element
(names, attributes, own text) needs a real parser. The standard library's expat-based one reports each
element as it ends, so no document is held as a tree: beside its text, a walk only needs the elements
that are open. External entities are never fetched: expat does not load them, and an undefined entity
makes the document a reject.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs

XML_WHITESPACE = " \t\r\n"

NODE_SCHEMA = ("doc_id bigint, ordinal int, depth int, name string, attributes map<string,string>, raw_text string, "
               "sibling_pos int, root string, parent string, parent_attributes map<string,string>, parent_pos int")
REJECT_SCHEMA = "doc_id bigint, error string"
CHUNK = 1 << 16
FRAME_ROWS = 10_000


class _Nothing:
    """A parser's target that only lets it check the document."""


class _Elements:
    """A parser's target that collects a row for each element when it ends."""

    def __init__(self):
        self.ended: list[tuple] = []
        self.open: list[tuple] = []
        self.started = 0

    def start(self, name: str, attributes: dict[str, str]) -> None:
        position = 1
        if self.open:
            siblings = self.open[-1][-1]
            siblings[name] += 1
            position = siblings[name]
        self.started += 1
        self.open.append((self.started, name, attributes, position, [], Counter()))

    def data(self, text: str) -> None:
        self.open[-1][4].append(text)

    def end(self, name: str) -> None:
        ordinal, _, attributes, position, texts, _ = self.open.pop()
        root = self.open[0][1] if self.open else name
        parent = self.open[-1][1:4] if self.open else (None, None, None)
        self.ended.append((ordinal, len(self.open), name, attributes, "".join(texts), position, root, *parent))


def check_document(text: str) -> None:
    """Raises ``ET.ParseError`` when the document is not well-formed."""
    parser = ET.XMLParser(target=_Nothing())
    parser.feed(text)
    parser.close()


def walk(chunks: Iterable[str | bytes]) -> Iterator[tuple]:
    """The elements of one document, given in pieces, each when it ends.

    Each row: ordinal in document order (1-based), depth (0 for the root), name, attributes, own text
    (character data without descendants'), position among the parent's children of the same name
    (1-based), the root's name, and the parent's name, attributes and position.
    """
    elements = _Elements()
    parser = ET.XMLParser(target=elements)
    for chunk in chunks:
        parser.feed(chunk)
        yield from elements.ended
        elements.ended.clear()
    parser.close()
    yield from elements.ended


def _frames(rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    columns = [column.split()[0] for column in NODE_SCHEMA.split(", ")]
    held = []

    def frame() -> pd.DataFrame:
        made = pd.DataFrame(held, columns=columns)
        made["parent_pos"] = made["parent_pos"].astype("Int64")
        return made

    for row in rows:
        held.append(row)
        if len(held) == FRAME_ROWS:
            yield frame()
            held.clear()
    yield frame()


def element_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: one row per element of every well-formed document."""
    def rows():
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["xml"]):
                try:
                    check_document(text)
                except (ET.ParseError, TypeError):
                    continue
                for row in walk(text[at:at + CHUNK] for at in range(0, len(text), CHUNK)):
                    yield doc_id, *row

    return _frames(rows())


def file_element_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: one row per element of the files named by ``path``; ``doc_id`` numbers them from 0."""
    def rows():
        for batch in batches:
            for number, path in enumerate(batch["path"]):
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_stream(name) as stream:
                    for row in walk(iter(lambda: stream.read(CHUNK), b"")):
                        yield number, *row

    return _frames(rows())


def malformed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: documents that are not well-formed, with the parser's message."""
    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["xml"]):
            try:
                check_document(text)
            except (ET.ParseError, TypeError) as exc:
                out.append((doc_id, str(exc)))
        yield pd.DataFrame(out, columns=["doc_id", "error"])
