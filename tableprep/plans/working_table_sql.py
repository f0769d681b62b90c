"""Reference SQL (DuckDB dialect) for the working-table jobs.

Each constant states in plain SQL what one job of :mod:`working_table`
returns, over a view named ``housing_blocks`` (and ``audit_log``,
``csv_files`` for the record jobs).  The tests run both and compare.
Quantiles are written with explicit ranks: the lower quantile is the value
at rank ceil(p*n) among the non-null, non-NaN values.
"""

from __future__ import annotations

# Columns of the surveyed housing table, in stored order, with their types.
HOUSING_COLUMNS = [
    ("block_id", "bigint"), ("district", "string"), ("longitude", "double"), ("latitude", "double"),
    ("median_age", "int"), ("total_rooms", "bigint"), ("total_bedrooms", "double"),
    ("population", "bigint"), ("households", "bigint"), ("median_income", "double"),
    ("median_value", "double"), ("proximity", "string"), ("surveyed_on", "date"),
    ("loaded_at", "timestamp_ntz"), ("is_rural", "boolean"), ("remarks", "string"),
]
NUMERIC = [c for c, t in HOUSING_COLUMNS if t in ("bigint", "int", "double")]
TEXT = [c for c, t in HOUSING_COLUMNS if t == "string"]
ALL = [c for c, _ in HOUSING_COLUMNS]
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _is_nan(x: str) -> str:
    # a text test: DuckDB folds isnan() to false when Parquet statistics
    # (which leave NaN out) suggest the column holds none
    return f"(lower(({x})::varchar) in ('nan', '-nan'))"


def _union(parts: list[str]) -> str:
    return "\nunion all\n".join(parts)


TABLE_SHAPE_SQL = f"select count(*)::bigint as samples, {len(ALL)}::int as attributes from housing_blocks"

NULL_COUNTS_SQL = _union([
    f"select '{c}' as feature, count(*) filter (where {c} is null) as nulls, count(*) as rows from housing_blocks"
    for c in ALL])

MISSING_REPORT_SQL = f"""
with n as ({NULL_COUNTS_SQL}),
u as (select feature, rows, (nulls * 2000000 + rows) // (2 * rows) as units from n where rows > 0)
select n.feature, printf('%d.%04d', u.units // 10000, u.units % 10000) as missing
from n left join u using (feature)
"""

UNIQUE_COUNT_EXACT_SQL = _union([
    f"select '{c}' as feature, (count(distinct {c}) + coalesce(max(({c} is null)::int), 0))::bigint as unique "
    f"from housing_blocks" for c in ALL])

COLUMN_TYPES_SQL = _union([
    (f"select '{c}' as feature, case when count(distinct {c}) + coalesce(max(({c} is null)::int), 0) < 500 "
     f"then 'categorial' else 'string' end as type from housing_blocks") if t == "string"
    else f"select '{c}' as feature, '{t}' as type"
    for c, t in HOUSING_COLUMNS])

SUMMARY_STATS_NUMERIC_SQL = _union([
    f"select '{c}' as feature, count({c}) as count, avg({c}::double) as mean, stddev_samp({c}::double) as stddev, "
    f"min({c}::double) as min, max({c}::double) as max from housing_blocks" for c in NUMERIC])

SUMMARY_STRINGS_SQL = _union([
    f"select '{c}' as feature, count({c}) as count, "
    f"avg(case when regexp_matches(trim({c}), '{DECIMAL_NUMBER}') then trim({c})::double end) as mean, "
    f"stddev_samp(case when regexp_matches(trim({c}), '{DECIMAL_NUMBER}') then trim({c})::double end) as stddev, "
    f"min({c}) as min, max({c}) as max from housing_blocks" for c in TEXT])

_VALUES = _union([f"select '{c}' as feature, {c}::double as x from housing_blocks" for c in NUMERIC])

_RANKED = f"""
v as (select * from ({_VALUES}) where x is not null and not {_is_nan('x')}),
r as (select feature, x, row_number() over (partition by feature order by x) as rn,
             count(*) over (partition by feature) as n from v)
"""

_FEATURES = _union([f"select '{c}' as feature" for c in NUMERIC])


def _quantile(p: float, name: str) -> str:
    return f"max(case when rn = greatest(1, ceil({p} * n)) then x end) as {name}"


QUARTILES_EXACT_SQL = f"""
with {_RANKED},
q as (select feature, {_quantile(0.25, 'q1')}, {_quantile(0.75, 'q3')}, max(n) as n from r group by feature)
select f.feature, q.q1, q.q3, coalesce(q.n, 0)::bigint as n from ({_FEATURES}) f left join q using (feature)
"""

MEDIAN_EXACT_SQL = f"""
with {_RANKED},
q as (select feature, {_quantile(0.5, 'median')} from r group by feature)
select f.feature, q.median from ({_FEATURES}) f left join q using (feature)
"""

IQR_BOUNDS_SQL = f"""
with q as ({QUARTILES_EXACT_SQL})
select feature, q1, q3, q3 - q1 as iqr, q1 - 1.5 * (q3 - q1) as lower, q3 + 1.5 * (q3 - q1) as upper from q
"""

_FENCE_ROW = ", ".join(
    f"max(case when feature = '{c}' then lower end) as {c}_lo, max(case when feature = '{c}' then upper end) as {c}_hi"
    for c in NUMERIC)


def _flag(c: str) -> str:
    x = f"t.{c}::double"
    return (f"case when b.{c}_lo is null or t.{c} is null or {_is_nan(x)} then false "
            f"else ({x} < b.{c}_lo or {x} > b.{c}_hi) end")


_FLAGS = ", ".join(f"{_flag(c)} as {c}_o" for c in NUMERIC)
_ANY = " or ".join(f"{c}_o" for c in NUMERIC)
_SRC = ", ".join(ALL)
_SRC_FLAGS = ", ".join([*ALL, *[f"{c}_o" for c in NUMERIC]])

OUTLIER_FLAGS_SQL = f"""
with bounds as ({IQR_BOUNDS_SQL}),
b as (select {_FENCE_ROW} from bounds),
f as (select t.*, {_FLAGS} from housing_blocks t, b)
select {_SRC_FLAGS}, ({_ANY}) as is_outlier from f
"""

OUTLIER_ROWS_SQL = f"select {_SRC_FLAGS} from ({OUTLIER_FLAGS_SQL}) where is_outlier"

DROP_OUTLIERS_SQL = f"select {_SRC} from ({OUTLIER_FLAGS_SQL}) where not is_outlier"

ADD_FLAG_COLUMN_SQL = f"select {_SRC}, is_outlier from ({OUTLIER_FLAGS_SQL})"


def _share(c: str) -> str:
    x = f"t.{c}::double"
    return (f"select '{c}' as feature, count(*) filter (where {c}_o) as flagged, "
            f"count(*) filter (where b.{c}_lo is not null and not {_is_nan(x)} and {x} < b.{c}_lo) as below, "
            f"count(*) filter (where b.{c}_hi is not null and not {_is_nan(x)} and {x} > b.{c}_hi) as above, "
            f"count(*) as rows from fl t, b")


OUTLIER_SHARE_BY_COLUMN_SQL = f"""
with bounds as ({IQR_BOUNDS_SQL}),
b as (select {_FENCE_ROW} from bounds),
fl as ({OUTLIER_FLAGS_SQL})
{_union([_share(c) for c in NUMERIC])}
union all
select '*' as feature, count(*) filter (where is_outlier) as flagged, null::bigint as below,
       null::bigint as above, count(*) as rows from fl
"""

DUPLICATE_COUNT_SQL = f"""
select count(*)::bigint as rows, (select count(*) from (select distinct {_SRC} from housing_blocks))::bigint
       as distinct_rows,
       count(*) - (select count(*) from (select distinct {_SRC} from housing_blocks)) as duplicates
from housing_blocks
"""

DUPLICATE_COUNT_SUBSET_SQL = """
select count(*)::bigint as rows,
       (select count(*) from (select distinct district, proximity, median_age from housing_blocks))::bigint
       as distinct_keys,
       count(*) - (select count(*) from (select distinct district, proximity, median_age from housing_blocks))
       as duplicates
from housing_blocks
"""

DROP_DUPLICATES_SQL = f"select distinct {_SRC} from housing_blocks"

DUPLICATE_REPORT_SQL = f"select {_SRC}, count(*) as copies from housing_blocks group by all having count(*) >= 2"

WHOLE_TABLE_SQL = f"select {_SRC} from housing_blocks"

CLEANED_ROWS_SQL = f"""
with u as ({DROP_DUPLICATES_SQL}),
v as (select * from ({_union([f"select '{c}' as feature, {c}::double as x from u" for c in NUMERIC])})
      where x is not null and not {_is_nan('x')}),
r as (select feature, x, row_number() over (partition by feature order by x) as rn,
             count(*) over (partition by feature) as n from v),
q as (select feature, {_quantile(0.25, 'q1')}, {_quantile(0.75, 'q3')} from r group by feature),
bounds as (select feature, q1 - 1.5 * (q3 - q1) as lower, q3 + 1.5 * (q3 - q1) as upper from q),
b as (select {_FENCE_ROW} from bounds),
f as (select t.*, {_FLAGS} from u t, b)
select {_SRC} from f where not ({_ANY})
"""
