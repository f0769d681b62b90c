import datetime as dt

from pyspark.sql import functions as F

from tableprep.functions import cells as C
from tableprep.sources import uploads
from tableprep.sources.tables import CSV_LINES_SCHEMA
from tableprep.sources.uploads import FLAG_NAMES, HEADER, NO_HEADER, Uploads, typed_records

T0 = dt.datetime(2025, 1, 1)


def _lines(spark, files):
    rows = []
    for fid, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((fid, i, line, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, CSV_LINES_SCHEMA)


# made up for the test: small files with quoted cells, a blank line and a
# deliberately broken last line (a quote that never closes)
FILES = {
    1: ["id,name,amount,when,ok", '1, "Smith, J" ,2.5,2024-01-02,TRUE', '2,"say ""hi""",,2024-01-03,false\r',
        "", "3,x,NaN,2024-01-04 10:11:12,true", "bad,\"open"],
    2: ["10,20,30", "11,21,31", "11,21,31", "12,22"],
    3: ["x,x,,Y", "1,2,3,4", "5,6,7,8"],
    4: ["a,b", "p,q", "r,s"],
    5: ["12345678901234567890123,1", "98765432109876543210,2", "10:11:12,3"],
}


def test_cells_quotes_trim_and_nulls(spark):
    u = Uploads(_lines(spark, FILES), HEADER)
    cells = {(r["file_id"], r["line_no"], r["col_index"]): r["value"] for r in u.named_cells().collect()}
    assert cells[(1, 2, 1)] == "Smith, J"
    assert cells[(1, 3, 1)] == 'say "hi"'
    assert cells[(1, 3, 2)] is None
    assert cells[(1, 3, 4)] == "false"
    assert (1, 4, 0) not in cells and (1, 6, 0) not in cells      # blank line, unclosed quote
    assert cells[(2, 4, 2)] is None                                # short record padded


def test_header_names(spark):
    u = Uploads(_lines(spark, FILES), HEADER)
    names = {(r["file_id"], r["col_index"]): r["col_name"] for r in u.columns().collect()}
    assert [names[(3, i)] for i in range(4)] == ["x0", "x1", "_c2", "Y"]
    nh = Uploads(_lines(spark, FILES), NO_HEADER)
    names = {(r["file_id"], r["col_index"]): r["col_name"] for r in nh.columns().collect()}
    assert [names[(3, i)] for i in range(4)] == ["_c0", "_c1", "_c2", "_c3"]


def test_votes(spark):
    u = Uploads(_lines(spark, FILES))
    votes = {r["file_id"]: (r["vote"], r["has_header"]) for r in u.votes.collect()}
    assert votes[1][1] is True
    assert votes[2] == (-3, False)
    assert votes[4] == (0, False)      # every column is text: undecided, no header
    assert votes[3][1] is True


def test_inferred_types(spark):
    u = Uploads(_lines(spark, FILES))
    types = {(r["file_id"], r["col_index"]): r["type"] for r in u.columns().collect()}
    assert [types[(1, i)] for i in range(5)] == ["int", "string", "double", "timestamp", "boolean"]
    assert types[(2, 0)] == "int"
    assert types[(5, 0)] == "string"       # a time among big integers
    assert types[(5, 1)] == "int"


def test_decimal_and_timestamp_rules(spark):
    files = {7: ["12345678901234567890123", "98765432109876543210"],
             8: ["2024-01-01", "10:11:12", "2024-01-02 03:04:05"],
             9: ["1", "2.5e3", "Infinity"], 10: ["9223372036854775807", "1"]}
    u = Uploads(_lines(spark, files), NO_HEADER)
    types = {r["file_id"]: r["type"] for r in u.columns().collect()}
    assert types == {7: "decimal(23,0)", 8: "timestamp", 9: "double", 10: "bigint"}
    typed = {r["file_id"]: r["cells"] for r in typed_records(u).where(F.col("line_no") == 1).collect()}
    assert typed[7][0]["dec"] == 12345678901234567890123
    assert typed[10][0]["i64"] == 9223372036854775807


def test_copies_of_lines_count_once(spark):
    lines = _lines(spark, {6: ["a,b", "1,2", "3,4"]})
    doubled = lines.unionByName(lines)
    u = Uploads(doubled)
    shape = u.shapes().collect()[0]
    assert shape["samples"] == 2 and shape["attributes"] == 2


def test_facts_of_files_are_sent_once_or_shuffled(spark, monkeypatch):
    from tableprep.sources import uploads
    lines = spark.range(40).selectExpr("id % 3 as file_id", "id as line_no")
    facts = spark.createDataFrame([(0, "a"), (1, "b"), (5, "c")], "file_id bigint, fact string")
    want = sorted((n % 3, n, "ab"[n % 3]) for n in range(40) if n % 3 < 2)
    sent = uploads.with_file_facts(lines, facts)
    plan = sent._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Generate" not in plan
    monkeypatch.setattr(uploads, "SMALL_FACTS", 0)
    monkeypatch.setattr(uploads, "FILE_PART", 13)
    shuffled = uploads.with_file_facts(lines, facts)
    assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
    assert [sorted(tuple(r) for r in table.collect()) for table in (sent, shuffled)] == [want, want]


def test_type_bits_are_the_type_flags(spark):
    # made up for the test: texts at the edges of the types
    texts = ["1", "-0", "+7", "2147483648", "9223372036854775808", "0" * 45 + "1", "9" * 39, "1.5", ".5", "5.", "1e5", "1e", "NaN",
             "-Infinity", "inf", "true", "FALSE", "truth", "2024-02-29", "2023-02-29", "2024-01-01 10:11:12", "2024-01-01 25:00:00",
             "10:11:12", "30:11:12", "12\n", "2024-01-01\n", "", " ", "x", None]
    flags = C.type_flags(F.col("v"))
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", C.type_bits(F.col("v"), FLAG_NAMES).alias("bits"), F.array(*[flags[n] for n in FLAG_NAMES]).alias("flags")).collect()
    assert {r.v: r.bits for r in rows} == {
        r.v: None if r.v is None else sum(1 << i for i, flag in enumerate(r.flags) if flag) for r in rows}


def test_lines_that_follow_each_other_stay_together(spark):
    lines = spark.range(400).selectExpr("id % 2 as file_id", "id div 4 as line_no", "concat('a,', id div 4) as line", "current_timestamp() as received_at")
    places = uploads.unique_lines(lines).selectExpr("file_id", "line_no", "spark_partition_id() as place").collect()
    assert len(places) == 200 and len({(r["file_id"], r["place"]) for r in places}) == 2
