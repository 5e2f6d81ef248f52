"""Headerless tab-separated review files.

The input is a table of whole files, as Spark's ``binaryFile`` source gives
them (``path``, ``modificationTime``/``modification_time``, ``length``,
``content``).  Files are spread over tasks, and a long file is parsed by many.
Since a quoted field may span lines, a line's meaning depends on all that is
before it: each byte range is first scanned for both cases, starting outside
or inside quotes, and running sums over the ranges then tell which case holds
and which line the range starts on.  Records that cross ranges are put
together again.  The parser is a small tokenizer that also keeps the physical
line each record starts on, which Spark's CSV reader does not report.

Rules: each record is decoded with the first given encoding in which all its
bytes are valid (UTF-8 unless told otherwise); when none fits, the first one is
used and every undecodable byte becomes U+FFFD; records end at
LF outside quotes and a CR right before that LF is dropped; a field opening
with a double quote runs to its closing quote and ``""`` inside stands for
one quote; blank lines are skipped; the first record sets the width and
longer records are skipped, shorter ones padded with nulls; empty fields and
the usual missing-value tokens become null.  A file without records fails.
"""

from __future__ import annotations

import codecs
import itertools
import math
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Field values read as missing: the empty string and the usual missing-value tokens of delimited files.
MISSING_TOKENS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])

FIELD_NAMES = ["label_raw", "product_code", "reviewer_code", "review_date", "review_text"]
RECORD_SCHEMA = (
    "path string, line_no bigint, n_fields int, status string, "
    + ", ".join(f"{n} string" for n in FIELD_NAMES)
    + ", encoding string"
)
# Records a parsing task hands on at a time.
RECORDS_PER_BATCH = 10_000
# Files above this size are cut into ranges of about this size, at line ends.
RANGE_BYTES = 4 << 20
# What a task gets to parse, about; it holds the files or ranges in memory together.
TASK_BYTES = 4 << 20

_QUOTED = re.compile(r'"((?:[^"]|"")*+)"', re.S)
_UNQUOTED = re.compile(r"[^\t\n]*")
_QUOTE_OPENS = re.compile(rb'[\t\n]"')
_QUOTE_CLOSES = re.compile(rb'(?:[^"]|"")*+"')


def _replace_each_byte(err: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (err.end - err.start), err.end


_ERROR_HANDLER = "reviewlens-replace-each-byte"


def decode(content: bytes, encodings: Sequence[str] = ("utf-8",)) -> tuple[str, str]:
    """The text and the encoding used: the first in which all bytes are valid.

    If there is none, the first encoding gives one U+FFFD per undecodable byte.
    """
    for encoding in encodings:
        try:
            return content.decode(encoding), encoding
        except UnicodeDecodeError:
            continue
    codecs.register_error(_ERROR_HANDLER, _replace_each_byte)
    return content.decode(encodings[0], errors=_ERROR_HANDLER), encodings[0]


def parse_records(text: str) -> Iterator[tuple[int, list[str], str]]:
    """(starting physical line, raw field values, the record's text) for every non-blank record."""
    pos, line, n = 0, 1, len(text)
    while pos < n:
        start_line, start = line, pos
        fields: list[str] = []
        while True:
            if pos < n and text[pos] == '"':
                m = _QUOTED.match(text, pos)
                if m is None:
                    # An unterminated quote runs to the end of the file.
                    value = text[pos + 1:].replace('""', '"')
                    line += text.count("\n", pos)
                    pos, unquoted = n, ""
                else:
                    value = m.group(1).replace('""', '"')
                    line += text.count("\n", m.start(), m.end())
                    pos = m.end()
                    rest = _UNQUOTED.match(text, pos)
                    unquoted = rest.group(0)
                    value += unquoted
                    pos = rest.end()
            else:
                m = _UNQUOTED.match(text, pos)
                value = unquoted = m.group(0)
                pos = m.end()
            if pos < n and text[pos] == "\t":
                fields.append(value)
                pos += 1
                continue
            # A carriage return before the line's end belongs to it, unless it stands inside quotes.
            if pos < n and unquoted.endswith("\r"):
                value = value[:-1]
            fields.append(value)
            if pos < n:
                pos += 1
                line += 1
            break
        if len(fields) == 1 and fields[0] == "":
            continue
        yield start_line, fields, text[start:pos]


def record_rows(path: str, content: bytes, width: int | None, encodings: Sequence[str], first_line: int = 1) -> Iterator[tuple]:
    """Rows of RECORD_SCHEMA; the first record sets the width unless given.

    Delimiters, quotes and line ends are ASCII bytes, so records are found in
    the bytes read as Latin-1 (one character each) and decoded one by one.
    """
    expected = width
    for line_no, fields, raw in parse_records(bytes(content).decode("latin-1")):
        encoding = encodings[0]
        if not raw.isascii():
            text, encoding = decode(raw.encode("latin-1"), encodings)
            fields = next(parse_records(text))[1]
        if expected is None:
            expected = len(fields)
        status = "kept" if len(fields) <= expected else "skipped"
        values = [None if f in MISSING_TOKENS else f for f in fields[:5]]
        values += [None] * (5 - len(values))
        yield (path, first_line + line_no - 1, len(fields), status, *values, encoding)


def parse_file(
    path: str, content: bytes, width: int | None = 5, encodings: Sequence[str] = ("utf-8",)
) -> Iterator[tuple]:
    """Rows of RECORD_SCHEMA for one file, which must have a record."""
    found = False
    for row in record_rows(path, content, width, encodings):
        found = True
        yield row
    if not found:
        raise ValueError(f"review file has no records: {path}")


def _batches(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    columns = ["path", "line_no", "n_fields", "status", *FIELD_NAMES, "encoding"]
    while batch := list(itertools.islice(rows, RECORDS_PER_BATCH)):
        yield pd.DataFrame(batch, columns=columns)


def parse_review_files(files: DataFrame, encodings: Sequence[str] = ("utf-8",), range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of every file: path, line_no, n_fields, status ('kept'/'skipped'), five fields, encoding.

    Files of more than ``range_bytes`` are parsed by many tasks, with the same result.
    Smaller ones are dealt out by size, however the table is stored.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _batches(parse_file(path, content, width=None, encodings=encodings))

    size = F.col("length") if "length" in files.columns else F.octet_length("content")
    is_long = F.coalesce(size > range_bytes, F.lit(False))
    totals = files.agg(F.sum(F.when(is_long, size)).alias("long"), F.sum(F.when(~is_long, size)).alias("short")).first()
    short = (files.where(~is_long) if totals["long"] else files).select("path", "content")
    if parsing_tasks(totals["short"]) > 1:
        short = short.repartition(parsing_tasks(totals["short"]), "path")
    parsed = short.mapInPandas(parse, RECORD_SCHEMA)
    if not totals["long"]:
        return parsed
    return parsed.unionByName(parse_in_ranges(files.where(is_long), encodings, range_bytes, parsing_tasks(totals["long"])))


def parsing_tasks(n_bytes: int | None) -> int:
    return max(1, math.ceil((n_bytes or 0) / TASK_BYTES))


def record_width(content: bytes) -> int | None:
    """Number of fields of the first record, read from as little of the file as holds it."""
    size = 1 << 16
    while True:
        text = content[:size].decode("latin-1")
        for _, fields, raw in parse_records(text):
            if size < len(content) and text.endswith(raw):
                break  # the record may go on behind the part that was read
            return len(fields)
        if size >= len(content):
            return None
        size *= 8


def line_ranges(content: bytes, range_bytes: int) -> Iterator[bytes]:
    """The content cut behind the first line end at or after every ``range_bytes``."""
    start = 0
    while start < len(content):
        end = content.find(b"\n", start + range_bytes - 1) + 1 or len(content)
        yield content[start:end]
        start = end


def whole_records(content: bytes, inside: bool) -> tuple[int, int, bool]:
    """Which part of a range holds whole records, and whether the range ends within quotes.

    ``inside`` says that it starts within quotes.  The first position is where
    the record it continues has ended, or -1 if that goes on.  The second is
    where the record cut off by its end begins, or its length.
    """
    first, last, at = (-1 if inside else 0), 0, 0
    if not inside and content.startswith(b'"'):
        at, inside = 1, True
    while True:
        if inside:
            closing = _QUOTE_CLOSES.match(content, at)
            if closing is None:
                return first, last, True
            at = closing.end()
        opening = _QUOTE_OPENS.search(content, at)
        stop = opening.start() + 1 if opening else len(content)
        last = content.rfind(b"\n", at, stop) + 1 or last
        if first < 0:
            first = content.find(b"\n", at, stop) + 1 or -1
        if opening is None:
            return first, len(content), False
        at, inside = opening.end(), True


def parse_in_ranges(files: DataFrame, encodings: Sequence[str], range_bytes: int, tasks: int) -> DataFrame:
    """As ``parse_review_files``, with the ranges of every file spread over this many tasks."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                width = record_width(bytes(content))
                if width is None:
                    raise ValueError(f"review file has no records: {path}")
                for i, part in enumerate(line_ranges(bytes(content), range_bytes)):
                    yield pd.DataFrame({"path": [path], "range": [i], "width": [width], "content": [part]})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, number, content in zip(batch["path"], batch["range"], map(bytes, batch["content"])):
                ended, _, still_inside = whole_records(content, inside=True)
                rows.append((path, number, whole_records(content, inside=False)[2], still_inside, ended >= 0, content.count(b"\n")))
            yield pd.DataFrame(rows, columns=["path", "range", "outside_to_inside", "inside_to_inside", "inside_ends_record", "lines"])

    def parse_whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                content = bytes(row.content)
                first, last, _ = whole_records(content, row.inside)
                if first >= 0:
                    line = row.first_line + content.count(b"\n", 0, first)
                    yield from _batches(record_rows(row.path, content[first:last], row.width, encodings, line))

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                content = bytes(row.content)
                first, last, ends_inside = whole_records(content, row.inside)
                parts = [(row.opened, content[:first] if first >= 0 else content)] if row.inside else []
                parts += [(row.range, content[last:])] if ends_inside and first >= 0 else []
                for opened, part in parts:
                    line = row.first_line + content.count(b"\n", 0, last)
                    yield pd.DataFrame({"path": [row.path], "opened": [opened], "range": [row.range], "width": [row.width], "first_line": [line], "part": [part]})

    def parse_joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield from _batches(record_rows(row.path, b"".join(bytes(p["part"]) for p in row.parts), row.width, encodings, row.first_line))

    cut_files = files.select("path", "content").mapInPandas(cut, "path string, range int, width int, content binary")
    ranges = cut_files.repartition(tasks, "path", "range")
    facts = ranges.mapInPandas(scan, "path string, range int, outside_to_inside boolean, inside_to_inside boolean, inside_ends_record boolean, lines long")
    placed = ranges.join(range_starts(facts).hint("shuffle_hash"), ["path", "range"])
    whole = placed.mapInPandas(parse_whole, RECORD_SCHEMA)
    crossing = placed.mapInPandas(edges, "path string, opened int, range int, width int, first_line long, part binary")
    joined = crossing.groupBy("path", "opened", "width").agg(
        F.min_by("first_line", "range").alias("first_line"), F.sort_array(F.collect_list(F.struct("range", "part"))).alias("parts")
    )
    return whole.unionByName(joined.mapInPandas(parse_joined, RECORD_SCHEMA))


def range_starts(facts: DataFrame) -> DataFrame:
    """(path, range, inside, first_line, opened): how each range starts, and the range where an open record began.

    A range either fixes the state behind it, whatever it was before, keeps it, or turns it round.
    So the state is the last fixed one, turned round as often as ranges since then did.
    """
    before = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    fixes = F.col("outside_to_inside") == F.col("inside_to_inside")
    turns = F.sum((F.col("outside_to_inside") & ~F.col("inside_to_inside")).cast("int")).over(so_far)
    counted = facts.withColumn("turns", turns).withColumn("fixed", F.when(fixes, F.struct(F.col("outside_to_inside").alias("state"), F.col("turns").alias("since"))))
    last_fixed, turned = F.last("fixed", ignorenulls=True).over(before), F.coalesce(F.last("turns").over(before), F.lit(0))
    turned_since = (turned - F.coalesce(last_fixed["since"], F.lit(0))) % 2 == 1
    started = counted.withColumn("inside", F.coalesce(last_fixed["state"], F.lit(False)) != turned_since)
    opens = F.when(F.col("inside"), F.col("inside_to_inside") & F.col("inside_ends_record")).otherwise(F.col("outside_to_inside"))
    return started.select(
        "path", "range", "inside",
        (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1).alias("first_line"),
        F.last(F.when(opens, F.col("range")), ignorenulls=True).over(before).alias("opened"),
    )


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files under ``path`` (a folder or glob) as a table of file contents."""
    return spark.read.format("binaryFile").load(path)


def kept_records(records: DataFrame, *more: str) -> DataFrame:
    return records.filter(F.col("status") == "kept").select("path", "line_no", *FIELD_NAMES, *more)


def skipped_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("status") == "skipped").select("path", "line_no", "n_fields")


def per_file_counts(records: DataFrame) -> DataFrame:
    """rows_kept, rows_skipped and null_text per file."""
    return records.groupBy("path").agg(
        F.count_if(F.col("status") == "kept").alias("rows_kept"),
        F.count_if(F.col("status") == "skipped").alias("rows_skipped"),
        F.count_if((F.col("status") == "kept") & F.col("review_text").isNull()).alias("null_text"),
    )


# Executors run the Python helpers above without this package installed:
# ship this module's functions by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
