import datetime as dt

from tableprep.operators import profile
from tableprep.sources.csv_files import header_vote, read_csv, read_csv_folders


def _write(tmp_path, name, text):
    p = tmp_path / name
    p.write_text(text)
    return str(p)


MIXED = 'x,y,z,w,q\n1,2.5,2024-01-02,true,"a, b"\n2,,2024-01-03,false,c\n3,4.0,,TRUE,d\n'


def test_header_modes(spark, tmp_path):
    with_header = _write(tmp_path, "mixed.csv", MIXED)
    without = _write(tmp_path, "mixed_noheader.csv", MIXED.split("\n", 1)[1])
    assert header_vote(spark, with_header) > 0
    assert header_vote(spark, without) < 0
    df = read_csv(spark, with_header, header="auto")
    assert df.columns == ["x", "y", "z", "w", "q"]
    assert dict(df.dtypes)["x"] == "int" and dict(df.dtypes)["y"] == "double"
    rows = df.orderBy("x").collect()
    assert rows[0]["q"] == "a, b" and rows[0]["z"] == dt.date(2024, 1, 2)
    nh = read_csv(spark, without, header="auto")
    assert nh.columns == ["_c0", "_c1", "_c2", "_c3", "_c4"] and nh.count() == 3


def test_all_text_file_is_undecided(spark, tmp_path):
    path = _write(tmp_path, "names.csv", "a,b\np,q\nr,s\n")
    assert header_vote(spark, path) == 0
    assert read_csv(spark, path, header="auto").columns == ["_c0", "_c1"]


def test_freeze_keeps_types_and_tags(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "s string, n int")
    base = profile.profile(df)
    usage = spark.createDataFrame([("s", "label"), ("nope", "feature")], "feature string, usage string")
    frozen = {r["feature"]: r for r in profile.freeze_profile(df.limit(1), base, usage).collect()}
    assert frozen["s"]["usage"] == "label" and frozen["n"]["usage"] == ""
    assert frozen["s"]["type"] == "categorial" and set(frozen) == {"s", "n"}


def test_folder_of_files_with_one_header_each(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    (folder / "a.csv").write_text("x,y\n1,p\n2,q\n")
    (folder / "b.csv").write_text("x,y\n3,r\n")
    df = read_csv(spark, str(folder), header="auto")
    assert df.columns == ["x", "y"] and df.count() == 3


def test_folders_decide_their_headers_apart(spark, tmp_path):
    body = ['1,"say ""hi"", then\\",2024-01-01 10:00:00.25', "2,  ,"]
    for name, first in (("named", ["n,t,at"]), ("bare", [])):
        (tmp_path / name).mkdir()
        for i, line in enumerate(body):
            _write(tmp_path / name, f"{i}.csv", "\n".join([*first, line, ""]))
    found = read_csv_folders(spark, [str(tmp_path / "named"), str(tmp_path / "bare")], spark.createDataFrame(
        [], "n int, t string, at timestamp_ntz").schema).collect()
    values = [(1, 'say "hi", then\\', dt.datetime(2024, 1, 1, 10, 0, 0, 250_000)), (2, None, None)]
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [(h, *v) for h in (False, True) for v in values]


def test_header_of_a_very_wide_file(spark, tmp_path):
    rows = [[f"c{i}" for i in range(1500)], ["1"] * 1500, ["2"] * 1500]
    assert header_vote(spark, _write(tmp_path, "wide.csv", "\n".join(map(",".join, rows)))) == 1500
