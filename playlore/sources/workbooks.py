"""Read mood labels from XLSX workbooks, parsing each workbook on an executor."""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from playlore.sources import inbox
from playlore.sources.inbox import HIDDEN

# Label sheet layout: a preamble, followed by these headers in columns A to D.
HEADER_ROW = 16
EXPECTED_HEADERS = ["Index", "Artist", "Title", "Mood"]
LABEL_COLUMNS = "ABCD"

PARSED_SCHEMA = (
    "file_name string, row_no int, accepted boolean,"
    " label_id string, artist string, title string, mood string, reason string, content binary"
)

# Exceptions raised when parsing a truncated, encrypted or malformed archive.
_PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Serialize the parser with its tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbooks(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of workbooks as ``file_name, content``; hidden files have null content."""
    raw_df = inbox.reader(spark).load(directory, "binaryFile")
    non_empty_df = raw_df.select(inbox.file_name(spark, directory), "content")
    empty_df = inbox.empty_files(spark, directory).selectExpr("*", "X'' AS content")
    hidden_df = inbox.hidden_files(spark, directory)
    return non_empty_df.unionByName(empty_df).unionByName(
        hidden_df, allowMissingColumns=True
    )


def parse_workbooks(workbooks_df: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Parse each workbook's first sheet into one row per label, using the CSV label column names.

    ``row_no`` is the row number in the sheet. A workbook that is unreadable or lacks the header
    produces one row with ``row_no`` 0, ``accepted`` false, a ``reason`` and its ``content``.
    """

    def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (file_name, *row, content if row[-1] else None)
                for file_name, content in zip(batch["file_name"], batch["content"])
                for row in _parse_label_rows(content, header_row)
            ]
            if rows:
                yield pd.DataFrame(rows)

    return workbooks_df.select("file_name", "content").mapInPandas(
        parse_batches, PARSED_SCHEMA
    )


def get_rejected_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the workbooks to quarantine, with their content and rejection reason."""
    return parsed_df.where("NOT accepted").select("file_name", "content", "reason")


def _parse_label_rows(content: bytes | None, header_row: int) -> list[tuple]:
    if content is None:
        return [(0, False, None, None, None, None, HIDDEN)]
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = dict(_iter_first_sheet_rows(archive))
    except _PARSE_ERRORS as error:
        reason = f"unreadable workbook: {type(error).__name__}: {error}"
    else:
        if rows.get(header_row) == EXPECTED_HEADERS:
            labels = (
                (n, cells) for n, cells in rows.items() if n > header_row and any(cells)
            )
            return [(row_no, True, *cells, None) for row_no, cells in labels]
        reason = f"row {header_row} is not the header {', '.join(EXPECTED_HEADERS)}"
    return [(0, False, None, None, None, None, reason)]


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, list[str | None]]]:
    def read_xml_part(target: str) -> ElementTree.Element:
        name = posixpath.normpath(posixpath.join("/xl", target))
        return ElementTree.fromstring(archive.read(name.lstrip("/")))

    relations = [
        relation.attrib for relation in read_xml_part("_rels/workbook.xml.rels")
    ]
    shared_strings = [
        _plain_text(item)
        for relation in relations
        if relation["Type"].endswith("/sharedStrings")
        for item in read_xml_part(relation["Target"]).iterfind("{*}si")
    ]
    first_sheet = read_xml_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
    [relation_id] = [
        value for name, value in first_sheet.items() if name.endswith("}id")
    ]
    [target] = [
        relation["Target"] for relation in relations if relation["Id"] == relation_id
    ]

    # A row or cell without an explicit address directly follows the previous one.
    row_no = 0
    for row in read_xml_part(target).iterfind("{*}sheetData/{*}row"):
        row_no = int(row.get("r", row_no + 1))
        cells: list[str | None] = [None] * len(LABEL_COLUMNS)
        index = -1
        for cell in row.iterfind("{*}c"):
            index = _column_index(cell.attrib["r"]) if "r" in cell.attrib else index + 1
            if index < len(cells):
                cells[index] = _cell_text(cell, shared_strings) or None
        yield row_no, cells


def _column_index(address: str) -> int:
    is_label_column = re.match(rf"[{LABEL_COLUMNS}]\d", address)
    return LABEL_COLUMNS.index(address[0]) if is_label_column else len(LABEL_COLUMNS)


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_plain_text, cell.iterfind("{*}is")))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "n" and float(value).is_integer():
        return str(int(Decimal(value)))
    return value


def _plain_text(item: ElementTree.Element) -> str:
    """Return the text of a string item and its rich-text runs, excluding phonetic hints."""
    return "".join(
        text.text or "" for text in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
