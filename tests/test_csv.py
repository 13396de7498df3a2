"""Raw CSV deliveries: files that differ in their columns, and large files."""

from __future__ import annotations

import os

from platewise.sources import files
from platewise.sources.files import read_listings_csv


def test_columns_are_bound_by_name_in_every_file(spark, scratch_dir):
    files = {
        "a.csv": "name,location,votes\nAda,North End,5\n",
        "b.csv": "location,name,votes\nSouth End,Bo,6\n",
        "c d.csv": "votes,name\n7,\"Cy, \"\"C\"\"\"\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = read_listings_csv(spark, scratch_dir).select("name", "location", "votes").collect()
    assert {tuple(r) for r in rows} == {("Ada", "North End", 5), ("Bo", "South End", 6), ('Cy, "C"', None, 7)}


def test_large_files_are_read_by_many_tasks(spark, scratch_dir, monkeypatch):
    # Texts made up for the test: line breaks, quotes and commas wherever a task may start.
    texts = ["plain", 'say ""hi""', "two\nlines", 'a"",""b\n""c"",\n\n', "x\r\ny", ",", '""\n""', " 5 ", "z" * 700]
    n = 3000
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n"), ("c.csv", "\r")):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as f:
            f.write(f"name,votes,location,address{end}")
            for i in range(n):
                f.write(f'"{texts[i * 7 % 9]}",{i},5" pan,"{texts[i % 3]}"{end}' if i % 5 else f"N/A,{i},,\u00e9{end}")
    columns = ["name", "votes", "location", "address"]
    whole = read_listings_csv(spark, scratch_dir).select(*columns)
    want = sorted(map(repr, whole.collect()))
    assert len(want) == 3 * n and whole.rdd.getNumPartitions() <= 3

    monkeypatch.setattr(files, "WHOLE_FILE_BYTES", 10_000)
    small_parts = {"spark.sql.files.maxPartitionBytes": "20011", "spark.sql.files.openCostInBytes": "1"}
    for key, value in small_parts.items():
        spark.conf.set(key, value)
    try:
        parts = read_listings_csv(spark, scratch_dir).select(*columns)
        got, tasks = sorted(map(repr, parts.collect())), parts.rdd.getNumPartitions()
    finally:
        for key in small_parts:
            spark.conf.unset(key)
    assert got == want and tasks > 10
