"""Delimited text against Python's csv module, on files made up for the test."""

import csv
import datetime as dt
import random

import pytest

from tableprep.sources.delimited_text import read_delimited

SIGNS = ["a", "b", " ", "\n", ",", ";", "\t", "|", "'", '"', "é", "don't", "\\"]


@pytest.fixture()
def small_parts(spark):
    """Files are cut into parts of a few lines, which begin inside quotes too."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("separator,quote", [(",", '"'), (";", "'"), ("\t", '"'), ("|", "'")])
def test_records_equal_those_of_one_reader(spark, tmp_path, small_parts, separator, quote):
    rnd = random.Random(ord(separator))
    rows = [[i, "".join(rnd.choices(SIGNS, k=rnd.choice([0, 1, 5, 40]))), "x", rnd.choice([0.5, ""])] for i in range(120)]
    for name, some in (("a", rows[:100]), ("b", rows[100:]), ("c", [])):
        with open(tmp_path / f"{name}.txt", "w", newline="") as file:
            writer = csv.writer(file, delimiter=separator, quotechar=quote, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n")
            writer.writerow(["n", "text", "kind", "share"])
            writer.writerows(some)
    found = read_delimited(spark, str(tmp_path), spark.createDataFrame([], "n int, text string, kind string, share double").schema)
    assert sorted(map(tuple, found.collect())) == [(separator, n, text or None, kind, share or None) for n, text, kind, share in rows]


def test_names_and_plain_files(spark, tmp_path):
    (tmp_path / "plain.txt").write_text("day;a b;\r\n2024-01-02;1,5;x\r\n\r\n2024-01-03;2,5\r\n")
    found = read_delimited(spark, str(tmp_path / "plain.txt"))
    assert found.columns == ["separator", "day", "a b", "_c2"]
    assert sorted(map(tuple, found.collect())) == [(";", "2024-01-02", "1,5", "x"), (";", "2024-01-03", "2,5", None)]
    typed = read_delimited(spark, str(tmp_path / "plain.txt"), spark.createDataFrame([], "d date, n int, t string").schema)
    assert {(r["d"], r["n"]) for r in typed.collect()} == {(dt.date(2024, 1, 2), None), (dt.date(2024, 1, 3), None)}


def test_files_without_records(spark, tmp_path):
    (tmp_path / "empty.txt").write_text("")
    assert read_delimited(spark, str(tmp_path / "empty.txt")).collect() == []
    (tmp_path / "head.txt").write_text("a|b\n")
    only = read_delimited(spark, str(tmp_path / "head.txt"))
    assert only.columns == ["separator", "a", "b"] and only.count() == 0
