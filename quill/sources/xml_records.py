"""Records from XML documents held in a column, one document per row.

Spark's XML reader works on files and its ``from_xml`` on single records, and
neither can tell a malformed document from a partial one. Documents here
arrive as rows, so each partition parses its own documents with the standard
library parser inside ``mapInPandas``; Spark still distributes the files and
everything after the parse is ordinary column work. Documents are parsed in
pieces and never held as a tree, so one may be as long as a string can be.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Functions here run inside Python workers; shipping them by value means executors
# need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = (
    "path string, well_formed boolean, position int, account string, model string, "
    "timestamp string, type string"
)
CHECK_SCHEMA = "path string, well_formed boolean, activations int"


#: Characters that the parser gets at a time, and records in one result batch.
PIECE, BATCH = 1 << 16, 10_000


class _Counter:
    """A parser target that builds no tree and counts the elements of one name."""

    def __init__(self, name: str):
        self.name, self.found = name, 0

    def start(self, tag, attributes):
        self.found += _local(tag) == self.name

    def close(self) -> int:
        return self.found


def _local(tag: str) -> str:
    """An element's name, whatever its namespace."""
    return tag.rpartition("}")[2]


def _pieces(content):
    return (content[i : i + PIECE] for i in range(0, len(content), PIECE))


def count_elements(content, name: str) -> int | None:
    """Elements called ``name`` in a document; None if it is null or not well-formed."""
    if content is None:
        return None
    parser = ET.XMLParser(target=_Counter(name))
    try:
        for piece in _pieces(content):
            parser.feed(piece)
        return parser.close()
    except ET.ParseError:
        return None


def elements(content, name: str) -> Iterator[tuple[int, ET.Element]]:
    """Position and element for everything called ``name`` in a well-formed document, each when it ends.

    Whatever lies outside the elements still open is freed, so memory follows the
    largest element and not the document.
    """
    parser = ET.XMLPullParser(("start", "end"))
    path, wanted, position = [], [], 0
    for piece in _pieces(content):
        parser.feed(piece)
        for event, element in parser.read_events():
            if event == "start":
                path.append(element)
                if _local(element.tag) == name:
                    position += 1
                    wanted.append((position, element))
                continue
            path.pop()
            if wanted and wanted[-1][1] is element:
                yield wanted.pop()
            if path and not wanted:
                path[-1].remove(element)


def _child_text(element, name: str) -> str:
    return "".join("".join(child.itertext()) for child in element if _local(child.tag) == name)


def _record_rows(batches: Iterator[pd.DataFrame], row_tag: str, fields: tuple[str, str]) -> Iterator[pd.DataFrame]:
    first, second = fields

    def records() -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                # a fault at the end rejects the whole document, so it is read to its end before any record goes out
                if count_elements(content, row_tag) is None:
                    yield path, False, None, None, None, None, None
                    continue
                for position, e in elements(content, row_tag):
                    yield path, True, position, _child_text(e, first), _child_text(e, second), e.get("timestamp"), e.get("type")

    rows = records()
    while some := list(islice(rows, BATCH)):
        yield pd.DataFrame(some, columns=["path", "well_formed", "position", "account", "model", "timestamp", "type"])


def _check_rows(batches: Iterator[pd.DataFrame], row_tag: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [count_elements(content, row_tag) for content in batch["content"]]
        yield pd.DataFrame({"path": batch["path"], "well_formed": [n is not None for n in found], "activations": [n or 0 for n in found]})


def xml_records(files: DataFrame, row_tag: str = "activation", fields=("account-number", "model")) -> DataFrame:
    """One row per ``row_tag`` element at any depth of each well-formed document.

    The two named children give ``account`` and ``model``: the text content
    of every such child (entities decoded, CDATA unwrapped, white space
    kept), concatenated in document order, empty when absent. A malformed
    document gives a single row with ``well_formed`` false and no record.
    """
    return files.select("path", "content").mapInPandas(
        lambda it: _record_rows(it, row_tag, tuple(fields)), RECORD_SCHEMA
    )


def xml_file_check(files: DataFrame, row_tag: str = "activation") -> DataFrame:
    """Per document: whether it is well-formed XML and how many ``row_tag`` elements it has."""
    return files.select("path", "content").mapInPandas(lambda it: _check_rows(it, row_tag), CHECK_SCHEMA)
