"""Records of large CSV files, cut out by many tasks.

A line break inside a quoted field looks like the end of a record, so a task
that starts in the middle of a file cannot tell at first which it sees.  Each
task therefore follows both readings of its part until they agree, usually
within a few records; a part without any quotes is kept in both.  The parts'
ends then tell which reading was right, and records that lie across parts are
put together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import new_work_dir

# Whole fields, then a quoted field that the line leaves open.
_LEFT_OPEN = re.compile(
    rb'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+,)*+"[^"]*+(?:""[^"]*+)*+')

# A row holds a whole record, a line or more of a broken one, or how its part ends.
_PIECES = "quoted boolean, record binary, line long, fragment binary, end string"
_BATCH_BYTES = 4 << 20


def left_open(line: bytes, quoted: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was before it."""
    if b'"' not in line:
        return quoted
    return _LEFT_OPEN.fullmatch(b'"' + line if quoted else line) is not None


class _Reading:
    """A part of a file read as starting inside a quoted field, or outside."""

    def __init__(self, quoted: bool, has_header: bool = False):
        self.label: bool | None = quoted
        self.quoted = quoted
        self.in_head = quoted  # still in the record that an earlier part began
        self.header_ahead = has_header
        self.begun: list[bytes] = []

    def add(self, number: int, line: bytes) -> Iterator[tuple]:
        self.quoted = left_open(line, self.quoted)
        if self.in_head:
            self.in_head = self.quoted
            yield self.label, None, number, line, None
            return
        self.begun.append(line)
        if self.quoted:
            return
        record = b"\n".join(self.begun)
        self.begun = []
        if record in (b"", b"\r"):
            return
        if not self.header_ahead:
            yield self.label, record, None, None, None
        self.header_ahead = False

    def close(self) -> Iterator[tuple]:
        if self.begun:
            yield self.label, None, -1, b"\n".join(self.begun), None
        yield self.label, None, None, None, "inside" if self.in_head else "open" if self.quoted else "closed"


def part_pieces(lines: Iterable[bytes], is_top: bool) -> Iterator[tuple]:
    """What one part of a file holds, under each reading that is still possible."""
    readings = [_Reading(False, has_header=is_top)] + ([] if is_top else [_Reading(True)])
    for number, line in enumerate(lines):
        for reading in readings:
            yield from reading.add(number, line)
        if len(readings) == 2 and not any(r.quoted for r in readings):
            readings.pop()
            readings[0].label = None
    for reading in readings:
        yield from reading.close()


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file", "start", *(c.split()[0] for c in _PIECES.split(", "))]
    lines = (row for batch in batches for row in zip(batch["file"], batch["start"], batch["line"]))
    rows, size = [], 0
    for (file, start), part in groupby(lines, key=lambda row: row[:2]):
        for piece in part_pieces((row[2] for row in part), start == 0):
            rows.append((file, start, *piece))
            size += 100 + len(piece[1] or piece[3] or b"")
            if size >= _BATCH_BYTES:
                yield pd.DataFrame(rows, columns=columns, dtype=object)
                rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def _true_readings(ends: list) -> list[tuple]:
    """For each part: whether it starts inside a quoted field, and the start of
    the part that began the record it starts in."""
    found = []
    for file, parts in groupby(sorted(ends, key=lambda r: (r.file, r.start)), key=lambda r: r.file):
        quoted, began = False, None
        for start, readings in groupby(parts, key=lambda r: r.start):
            found.append((file, start, quoted, began))
            end = next(r.end for r in readings if r.quoted in (None, quoted))
            if end != "inside":
                quoted, began = end == "open", start
    return found


def csv_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of header CSV files as texts (column ``record``), headers left out.

    The files are read once, in parts, and their records stored in a working folder.
    """
    folder = new_work_dir(spark, "csv-records")
    lines = spark.read.option("lineSep", "\n").text(files).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"))
    lines.mapInPandas(_cut, f"file string, start long, {_PIECES}").write.parquet(folder, compression="zstd")
    pieces = spark.read.parquet(folder)

    # One or two short rows for each part of a file.
    ends = pieces.filter("end IS NOT NULL").select("file", "start", "quoted", "end").collect()
    readings = spark.createDataFrame(
        _true_readings(ends), "file string, start long, starts_quoted boolean, began long")
    true = pieces.join(F.broadcast(readings), ["file", "start"]).filter("quoted IS NULL OR quoted = starts_quoted")
    whole = true.filter("record IS NOT NULL").select(F.col("record").cast("string").alias("record"))
    lines_in_order = F.sort_array(F.collect_list(F.struct("start", "line", F.col("fragment").cast("string").alias("text"))))
    joined = true.filter("fragment IS NOT NULL").groupBy(
        "file", F.when(F.col("line") < 0, F.col("start")).otherwise(F.col("began")).alias("began"),
    ).agg(F.array_join(lines_in_order["text"], "\n").alias("record"))
    # Where records end in CR LF, Spark's CSV reader turns those inside fields into LF too.
    unix = F.replace(F.left("record", F.length("record") - 1), F.lit("\r\n"), F.lit("\n"))
    return whole.unionByName(joined.select("record")).select(
        F.when(F.endswith("record", F.lit("\r")), unix).otherwise(F.col("record")).alias("record"))
