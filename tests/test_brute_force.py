"""Jobs without reference SQL, checked against plain-Python versions on
small tables the tests build (with blank lines, copies, quotes, nulls)."""

import datetime as dt
import json
import math
import random
import struct

from pyspark.sql import functions as F

from tableprep.operators import features, rows
from tableprep.plans.uploads import malformed_lines, upload_profiles
from tableprep.sources.tables import CSV_LINES_SCHEMA
from tableprep.sources.uploads import HEADER, Uploads

T0 = dt.datetime(2025, 1, 1)


def _split(line):
    """Reference splitter: commas outside quotes, then trim/unquote/trim."""
    cells, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    cells.append("".join(cur))
    out = []
    for c in cells:
        t = c.strip(" ")
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1].replace('""', '"').strip(" ")
        out.append(t if t != "" else None)
    return out


def _random_lines(seed, n_files=6):
    # made up for the test: random files with short and long rows, copies,
    # carriage returns and deliberately broken lines (an unclosed quote)
    rnd = random.Random(seed)
    words = ["a", "b c", "Zürich", "x,y", 'say "hi"', "", "  pad  ", "1", "-2", "3.5", "NaN", "true"]
    files = {}
    for f in range(n_files):
        k = rnd.randint(1, 5)
        lines = [",".join(f"h{j}" for j in range(k))]
        for _ in range(rnd.randint(0, 30)):
            cells = []
            for _ in range(rnd.choice([k, k, k, k - 1, k + 1])):
                w = rnd.choice(words)
                cells.append('"' + w.replace('"', '""') + '"' if ("," in w or '"' in w) else w)
            line = ",".join(cells)
            lines.append(rnd.choice([line, line, line + "\r", "", 'bad,"open']))
        files[100 + f] = lines
    return files


def _frame(spark, files, copies=True):
    data = []
    for fid, lines in files.items():
        for i, line in enumerate(lines, start=1):
            data.append((fid, i, line, T0 + dt.timedelta(seconds=i)))
            if copies and i % 7 == 0:
                data.append((fid, i, line, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(data, CSV_LINES_SCHEMA)


def _records(lines):
    """(line_no, cells) of usable lines: one trailing CR removed, blank and
    unclosed-quote lines skipped."""
    out = []
    for i, line in enumerate(lines, start=1):
        t = line[:-1] if line.endswith("\r") else line
        if t == "" or t.count('"') % 2 == 1:
            continue
        out.append((i, _split(t)))
    return out


def test_scan_matches_python_parser(spark):
    files = _random_lines(1)
    got = {}
    for r in Uploads(_frame(spark, files), HEADER).named_cells().collect():
        got[(r["file_id"], r["line_no"], r["col_index"])] = (r["col_name"], r["value"])
    want = {}
    for fid, lines in files.items():
        recs = _records(lines)
        if not recs:
            continue
        (_, head), body = recs[0], recs[1:]
        k = len(head)
        for line_no, cells in body:
            for j in range(k):
                want[(fid, line_no, j)] = (head[j] or f"_c{j}", cells[j] if j < len(cells) else None)
    assert got == want


def test_malformed_lines_match_python(spark):
    files = _random_lines(2)
    got = {(r["file_id"], r["line_no"]): (r["reason"], r["n_cells"], r["expected"])
           for r in malformed_lines(_frame(spark, files)).collect()}
    want = {}
    for fid, lines in files.items():
        texts = [(i, (l[:-1] if l.endswith("\r") else l)) for i, l in enumerate(lines, start=1)]
        texts = [(i, t) for i, t in texts if t != ""]
        if not texts:
            continue
        k = len(_split(texts[0][1]))
        for i, t in texts[1:]:
            if t.count('"') % 2 == 1:
                want[(fid, i)] = ("unclosed_quote", None, k)
            elif len(_split(t)) != k:
                want[(fid, i)] = ("short" if len(_split(t)) < k else "long", len(_split(t)), k)
    assert got == want


def test_upload_profile_matches_python(spark):
    files = {
        1: ["n,s,f", "1,a,1.5", "2,b,", "2,b,NaN", "3,,2.5", "", "3,c,2.5"],
        2: ["5,x", "6,x", "7,y"],
    }
    prof = {(r["file_id"], r["feature"]): r for r in upload_profiles(Uploads(_frame(spark, files))).collect()}
    n = prof[(1, "n")]
    assert (n["type"], n["count"], n["unique"], n["missing"], n["samples"]) == ("int", 5, 3, "0.0000", 5)
    assert math.isclose(n["mean"], 11 / 5) and n["median"] == 2.0 and (n["min"], n["max"]) == ("1", "3")
    s = prof[(1, "s")]
    assert (s["type"], s["unique"], s["missing"], s["min"], s["max"]) == ("categorial", 4, "20.0000", "a", "c")
    f = prof[(1, "f")]
    assert f["type"] == "double" and math.isnan(f["mean"]) and f["median"] == 2.5 and f["max"] == "NaN"
    c0 = prof[(2, "_c0")]                      # no header: distinct count one lower
    assert (c0["unique"], c0["samples"], c0["median"]) == (2, 3, 6.0)


def test_json_rows_round_trip(spark):
    data = [(1, "Zürich \"q\"", float("nan"), dt.datetime(2025, 1, 2, 3, 4, 5), dt.date(2024, 1, 1), None),
            (2, None, 2.5, dt.datetime(2025, 1, 2, 3, 4, 5, 120000), None, True)]
    df = spark.createDataFrame(data, "i int, s string, d double, t timestamp_ntz, dt date, b boolean")
    got = [json.loads(r["json"]) for r in rows.json_rows(df).orderBy("json").collect()]
    assert got[0] == {"i": 1, "s": 'Zürich "q"', "d": "NaN", "t": "2025-01-02T03:04:05", "dt": "2024-01-01"}
    assert got[1] == {"i": 2, "d": 2.5, "t": "2025-01-02T03:04:05.12", "b": True}


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit (standard: the tail bytes form one block)."""
    c1, c2 = 0xCC9E2D51, 0x1B873593

    def mix(k):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * c2) & 0xFFFFFFFF

    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        h ^= mix(struct.unpack_from("<I", data, i * 4)[0])
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    if tail:
        h ^= mix(int.from_bytes(tail, "little"))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def _slot(term: str, size: int) -> int:
    return _murmur3_32(term.encode("utf-8")) % size


def test_hash_slots_match_murmur3(spark):
    size = 1 << 18
    data = [(2.5, "Zürich", True), (0.0, "a b", False), (None, None, None)]
    df = spark.createDataFrame(data, "num double, txt string, flag boolean")
    got = [r["features"] for r in features.hash_features(df).collect()]
    for (num, txt, flag), vec in zip(data, got):
        want = {}
        if num is not None:
            want[_slot("num", size)] = want.get(_slot("num", size), 0.0) + num
        if txt is not None:
            s = _slot(f"txt={txt}", size)
            want[s] = want.get(s, 0.0) + 1.0
        if flag is not None:
            s = _slot(f"flag={'true' if flag else 'false'}", size)
            want[s] = want.get(s, 0.0) + 1.0
        assert dict(zip(vec.indices.tolist(), vec.values.tolist())) == want


def test_stream_null_counts_equal_batch(spark, tmp_path):
    from tableprep.operators.profile import null_counts
    from tableprep.streaming import jobs
    src = str(tmp_path / "src")
    df = spark.createDataFrame([(1, None), (None, "a"), (None, None)], "x int, s string")
    df.write.parquet(f"{src}/a")
    df.limit(1).write.parquet(f"{src}/b")
    jobs.null_counts_stream(spark, f"{src}/*", str(tmp_path / "res"), str(tmp_path / "ck"))
    got = {r["feature"]: (r["nulls"], r["rows"]) for r in jobs.latest_snapshot(spark, str(tmp_path / "res")).collect()}
    both = spark.read.parquet(f"{src}/*")
    want = {r["feature"]: (r["nulls"], r["rows"]) for r in null_counts(both).collect()}
    assert got == want
