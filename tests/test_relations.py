"""Version changes, joinable columns and keys, against plain Python on made-up rows."""

import random

import pytest
from tableprep.operators.changes import apply_changes, table_changes
from tableprep.operators.joinable import joinable_columns
from tableprep.sources.uploads import with_file_facts
from tests.compare import normalise

ROWS = "id bigint, `a b` string, x double"


def test_changes_lead_from_one_version_to_the_other(spark, workspace):
    nan = float("nan")
    old = [(1, "same", 1.0)] * 2 + [(2, "gone", nan), (3, "old", 1.0), (4, "one", 1.0), (4, "two", 1.0), (None, "n", nan)] * 2
    new = [(1, "same", 1.0)] * 3 + [(3, "new", None)] * 2 + [(4, "three", 1.0), (None, "m", nan), (None, "m", nan), (5, None, None)]
    workspace.create("t", spark.createDataFrame(old, ROWS))
    workspace.commit("t", spark.createDataFrame(new, ROWS))
    changes = workspace.compare("t", 0, 1, "id")
    assert normalise(changes.collect()) == normalise([
        ("added", 1, 1, "same", 1.0), ("removed", 2, 2, "gone", nan), ("before", 2, 3, "old", 1.0), ("after", 2, 3, "new", None),
        ("removed", 2, 4, "one", 1.0), ("removed", 2, 4, "two", 1.0), ("added", 1, 4, "three", 1.0), ("added", 1, 5, None, None),
        ("before", 2, None, "n", nan), ("after", 2, None, "m", nan)])
    assert normalise(apply_changes(workspace.load("t", 0), changes).collect()) == normalise(new)
    assert table_changes(workspace.load("t", 1), workspace.load("t", 1), "id").count() == 0


def test_reserved_names_are_refused(spark):
    table = spark.createDataFrame([(1, 2)], "id int, copies int")
    with pytest.raises(ValueError, match="copies"):
        table_changes(table, table, "id")


@pytest.mark.parametrize("share", [0.9, 0.5, 1.0])
def test_joinable_columns_equal_comparing_all_pairs(spark, share):
    rnd = random.Random(7)
    columns = {(f, c): {str(v) for v in rnd.sample(range(60), rnd.choice([1, 2, 9, 10, 11, 30, 55]))} for f in range(8) for c in range(3)}
    columns[8, 0], columns[8, 1] = {str(v) for v in range(60)}, {"0", "1.0", "A", "a"}
    columns[9, 0] = columns[0, 0]
    cells = [(f % 2, f, c, v, 1) for (f, c), values in columns.items() for v in values for _ in range(rnd.randint(1, 2))]
    cells += [(0, 2, 5, None, 1)]
    frame = spark.createDataFrame(cells, "project_id int, file_id bigint, col_index int, value string, shared int")
    want = sorted((*a, *b, len(va), len(va & vb)) for a, va in columns.items() for b, vb in columns.items()
                  if a[0] != b[0] and a[0] % 2 == b[0] % 2 and len(va & vb) >= share * len(va))
    got = joinable_columns(frame, "project_id", share)
    assert sorted(tuple(r) for r in got.select("file_id", "col_index", "other_file_id", "other_col_index", "distinct_values",
                                               "shared").collect()) == want
