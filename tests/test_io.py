"""Round trips of the writers, the line parser and the catalog."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import types as T
from tickerflow.sources import bar_files, catalog
from tickerflow.sources.schema import BAR_LINES_SCHEMA

SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("v", T.DoubleType())])


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tickerflow-test-"), name)


# Delivered lines, made up for the test, with the kinds of damage files arrive with.
DIRTY_LINES = [
    "﻿id,ticker,date,time,open,high,low,close,volume",
    "2,AAA,20150701,09:17:00,1,2,1,abc,10\r",
    "3,AAA,20150701,09:18:00,1,2",
    "4,AAA,20150701,09:19:00,1,2,1,2,10,extra",
    "5,,20150701,09:20:00,1,2,1,2,",
    '6,"AAA",20150701,09:21:00, 1 ,2,1,\\N,10',
    "",
    "\r",
]


def test_parser_keeps_bad_rows_with_nulls(spark):
    import datetime

    landed = datetime.datetime(2015, 7, 2)
    lines = spark.createDataFrame(
        [(1, "f.csv", landed, i + 1, line) for i, line in enumerate(DIRTY_LINES)], BAR_LINES_SCHEMA
    )
    rows = {r.transid: r for r in bar_files.parse_bar_lines(lines).collect()}
    assert len(rows) == 6
    assert rows["id"].ticker == "ticker" and rows["id"].openprice is None
    assert rows["2"].closeprice is None and rows["2"].volume == 10.0
    assert rows["3"].lowprice is None and rows["3"].highprice == 2.0
    assert rows["4"].volume == 10.0
    assert rows["5"].ticker is None and rows["5"].volume is None
    assert rows["6"].ticker == '"AAA"' and rows["6"].openprice == 1.0 and rows["6"].closeprice is None
    profile = bar_files.profile_lines(lines).collect()[0]
    assert (profile.total_lines, profile.empty_lines, profile.short_lines, profile.long_lines) == (8, 2, 1, 1)
    assert (profile.bad_number_lines, profile.null_ticker_lines, profile.header_lines) == (3, 1, 1)
    columns = bar_files.infer_columns(lines)
    assert [c[1] for c in columns] == [f"col{i}" for i in range(9)]


def test_catalog_registration_is_replaceable(spark):
    path = fresh("bars")
    spark.createDataFrame([("A", 1.0)], SCHEMA).write.parquet(path)
    base = fresh("db")
    catalog.register_table(spark, path, "testmarket", "t", database_location=base)
    table = catalog.register_table(spark, path, "testmarket", "t", database_location=base)
    assert table.count() == 1
    databases, tables = catalog.list_tables(spark, "testmarket")
    assert "testmarket" in databases and "t" in tables
    assert os.path.exists(path)


def test_reading_a_folder_of_files_matches_parsed_lines(spark):
    import datetime

    folder = fresh("landing")
    os.makedirs(folder)
    for name, sep in (("x.csv", ","), ("y.tsv", "\t")):
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write("\n".join(line.replace(",", sep) for line in DIRTY_LINES) + "\n")
    got = bar_files.read_bar_files(spark, os.path.join(folder, "x.csv"))
    tabbed = bar_files.read_bar_files(spark, os.path.join(folder, "y.tsv"), sep="\t")
    lines = spark.createDataFrame(
        [(1, "x.csv", datetime.datetime(2015, 7, 2), i + 1, line) for i, line in enumerate(DIRTY_LINES)],
        BAR_LINES_SCHEMA,
    )
    want = sorted(map(tuple, bar_files.parse_bar_lines(lines).collect()), key=str)
    assert sorted(map(tuple, got.drop("file_name").collect()), key=str) == want
    assert sorted(map(tuple, tabbed.drop("file_name").collect()), key=str) == want


def test_byte_order_mark_counts_only_where_a_file_starts(spark):
    # Made-up lines: the mark in the second line is part of its text.
    lines = spark.createDataFrame([(1, "\ufeff7,AAA"), (2, "\ufeff8,BBB")], "line_no long, line string")
    assert [r.transid for r in bar_files.parse_bar_lines(lines, keep=("line_no",)).orderBy("line_no").collect()] == ["7", "\ufeff8"]
