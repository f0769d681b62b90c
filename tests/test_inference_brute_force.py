"""Type inference and the header vote against a plain-Python version of
the rules, on random files mixing integers, big integers, decimals, numbers,
booleans, dates, times, timestamps and text."""

import datetime as dt
import random
import re

from tableprep.sources.tables import CSV_LINES_SCHEMA
from tableprep.sources.uploads import Uploads
from tests.test_brute_force import _records

T0 = dt.datetime(2025, 1, 1)
INT = re.compile(r"^[+-]?[0-9]+$")
FLOAT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _digits(c):
    d = c.lstrip("+-").lstrip("0")
    return max(len(d), 1)


def _valid_date(c):
    try:
        dt.date.fromisoformat(c)
        return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", c) is not None
    except ValueError:
        return False


def _valid_ts(c):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", c):
        try:
            dt.datetime.fromisoformat(c)
            return True
        except ValueError:
            return False
    if re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", c):
        try:
            dt.time.fromisoformat(c)
            return True
        except ValueError:
            return False
    return _valid_date(c)


def _reads(c, t):
    if t == "int":
        return bool(INT.match(c)) and -2**31 <= int(c) < 2**31
    if t == "bigint":
        return bool(INT.match(c)) and -2**63 <= int(c) < 2**63
    if t.startswith("decimal"):
        p = int(t[8:-3])
        return bool(INT.match(c)) and _digits(c) <= p
    if t == "double":
        return bool(FLOAT.match(c)) or c.lstrip("+-") in ("NaN", "Infinity")
    if t == "boolean":
        return c.lower() in ("true", "false")
    if t == "date":
        return _valid_date(c)
    if t == "timestamp":
        return _valid_ts(c)
    return True


def _infer(cells):
    vals = [c for c in cells if c is not None]
    if not vals:
        return "string"
    if all(_reads(c, "int") for c in vals):
        return "int"
    if all(_reads(c, "bigint") for c in vals):
        return "bigint"
    if all(INT.match(c) and _digits(c) <= 38 for c in vals):
        return f"decimal({max(_digits(c) for c in vals)},0)"
    for t in ("double", "boolean", "date", "timestamp"):
        if all(_reads(c, t) for c in vals):
            return t
    return "string"


KINDS = {
    "int": lambda r: str(r.randint(-1000, 1000)),
    "big": lambda r: str(r.randint(10**12, 10**15)),
    "huge": lambda r: str(r.randint(10**19, 10**24)),
    "num": lambda r: f"{r.uniform(-50, 50):.3f}",
    "bool": lambda r: r.choice(["true", "FALSE", "True"]),
    "date": lambda r: f"2024-0{r.randint(1, 9)}-1{r.randint(0, 9)}",
    "ts": lambda r: r.choice([f"2024-01-0{r.randint(1, 9)} 1{r.randint(0, 9)}:00:00", "10:11:12", "2024-02-02"]),
    "text": lambda r: r.choice(["abc", "x y", "n/a"]),
}


def _files(seed):
    rnd = random.Random(seed)
    files = {}
    for f in range(30):
        kinds = [rnd.choice(list(KINDS)) for _ in range(rnd.randint(1, 4))]
        header = rnd.random() < 0.5
        lines = [",".join(f"c{j}" for j in range(len(kinds)))] if header else []
        for _ in range(rnd.randint(1, 12)):
            cells = []
            for kind in kinds:
                v = KINDS[kind](rnd)
                if rnd.random() < 0.1:
                    v = rnd.choice(["", "NaN", "x"])
                cells.append(v)
            lines.append(",".join(cells))
        files[f] = lines
    return files


def test_types_and_votes_match_python(spark):
    files = _files(5)
    data = [(fid, i, line, T0) for fid, lines in files.items() for i, line in enumerate(lines, start=1)]
    u = Uploads(spark.createDataFrame(data, CSV_LINES_SCHEMA))
    votes = {r["file_id"]: (r["vote"], r["has_header"]) for r in u.votes.collect()}
    types = {(r["file_id"], r["col_index"]): r["type"] for r in u.columns().collect()}
    for fid, lines in files.items():
        recs = [cells for _, cells in _records(lines)]
        head, body = recs[0], recs[1:]
        k = len(head)
        cols = [[(r[j] if j < len(r) else None) for r in body] for j in range(k)]
        vote = 0
        for j in range(k):
            t = _infer(cols[j])
            if t != "string" and head[j] is not None:
                vote += -1 if _reads(head[j], t) else 1
        assert votes[fid] == (vote, vote > 0), fid
        rows = body if vote > 0 else recs
        for j in range(k):
            want = _infer([(r[j] if j < len(r) else None) for r in rows])
            assert types[(fid, j)] == want, (fid, j)
