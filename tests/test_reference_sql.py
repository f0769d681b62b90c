"""The working-table jobs agree with their reference SQL on the small tables."""

import os

import pytest

from tableprep.plans import records, records_sql, uploads, working_table as wt, working_table_sql as S
from tests.compare import diff, duck

CASES = {
    "null_counts": (wt.null_counts, S.NULL_COUNTS_SQL),
    "missing_report": (wt.missing_report, S.MISSING_REPORT_SQL),
    "unique_count_exact": (wt.unique_count_exact, S.UNIQUE_COUNT_EXACT_SQL),
    "column_types": (wt.column_types, S.COLUMN_TYPES_SQL),
    "summary_stats_numeric": (wt.summary_stats_numeric, S.SUMMARY_STATS_NUMERIC_SQL),
    "summary_strings": (wt.summary_strings, S.SUMMARY_STRINGS_SQL),
    "median_exact": (wt.median_exact, S.MEDIAN_EXACT_SQL),
    "quartiles_exact": (wt.quartiles_exact, S.QUARTILES_EXACT_SQL),
    "iqr_bounds": (wt.iqr_bounds, S.IQR_BOUNDS_SQL),
    "outlier_flags": (wt.outlier_flags, S.OUTLIER_FLAGS_SQL),
    "outlier_share_by_column": (wt.outlier_share_by_column, S.OUTLIER_SHARE_BY_COLUMN_SQL),
    "drop_outliers_commit": (wt.drop_outliers_commit, S.DROP_OUTLIERS_SQL),
    "duplicate_count": (wt.duplicate_count, S.DUPLICATE_COUNT_SQL),
    "duplicate_count_subset": (wt.duplicate_count_subset, S.DUPLICATE_COUNT_SUBSET_SQL),
    "duplicate_report": (wt.duplicate_report, S.DUPLICATE_REPORT_SQL),
    "drop_duplicates_commit": (wt.drop_duplicates_commit, S.DROP_DUPLICATES_SQL),
    "commit_version": (wt.commit_version, S.WHOLE_TABLE_SQL),
    "audit_actions_by_file": (records.audit_actions_by_file, records_sql.AUDIT_ACTIONS_BY_FILE_SQL),
    "audit_history": (records.audit_history, records_sql.AUDIT_HISTORY_SQL),
    "working_table_names": (uploads.working_table_names, records_sql.WORKING_TABLE_NAMES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols, rows = duck(data_dir, sql)
    assert diff(df.columns, [tuple(r) for r in df.collect()], cols, rows) == []


def test_clean_then_profile_counts_match_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    prof = {r["feature"]: r for r in wt.clean_then_profile(spark, data_dir).collect()}
    _, rows = duck(data_dir, f"select count(*) from ({S.CLEANED_ROWS_SQL})")
    assert prof["block_id"]["count"] == rows[0][0]
