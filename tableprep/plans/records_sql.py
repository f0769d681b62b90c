"""Reference SQL (DuckDB dialect) for the record jobs of :mod:`records`
and the naming job of :mod:`uploads`, over views named as the tables."""

from __future__ import annotations

_FILE_ID = ("case when regexp_matches(trim(csvfileid, ' \t\n\r'), '^[+-]?[0-9]+$') "
            "then try_cast(trim(csvfileid, ' \t\n\r') as bigint) end")

AUDIT_HISTORY_SQL = f"""
select monitor_id, action, {_FILE_ID} as file_id, tablename, query from audit_log
"""

AUDIT_ACTIONS_BY_FILE_SQL = f"""
select {_FILE_ID} as file_id,
       count(*) filter (where action = 'dropduplicate') as n_dropduplicate,
       count(*) filter (where action = 'dropOutliers') as n_dropoutliers,
       count(*) as n_actions,
       arg_max(action, monitor_id) as last_action
from audit_log group by all
"""

WORKING_TABLE_NAMES_SQL = r"""
with s as (select file_id, project_id, regexp_extract(file_path, '([^/\\]*)$', 1) as segment from csv_files),
t as (select file_id, project_id, split_part(segment, '.', 1) as stem from s)
select file_id, stem, stem || '_' || file_id || '_' || project_id as base_name,
       stem || '_' || file_id || '_' || project_id || '_prerocessing' as working_name
from t
"""

LATEST_SESSION_TAGS_SQL = """
with latest as (select file_id, arg_max(session_id, (tagged_at, session_id)) as session_id
                from usage_tags group by file_id)
select t.file_id, t.session_id, t.tag_id, t.feature, t.usage
from usage_tags t join latest using (file_id, session_id)
"""
