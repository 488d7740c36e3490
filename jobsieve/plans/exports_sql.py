"""DuckDB SQL reference implementations of the queries in `exports`."""

from jobsieve.plans.common_sql import (
    LAST_ID,
    SUBMISSIONS,
    format_timestamp_sql,
    job_hash,
    local,
    to_utc_sql,
)

_TEXT_COLUMNS = "source, title, company, coalesce(link, '') AS link"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

EXPORT_CSV = f"""SELECT {_TEXT_COLUMNS}, coalesce({format_timestamp_sql(to_utc_sql("created_at"))}, '') AS created_at FROM jobs"""

EXPORT_REPORT = f"""SELECT {_TEXT_COLUMNS}, coalesce({format_timestamp_sql(local("created_at"))}, '') AS created_local FROM jobs"""

EXPORT_MONTHLY_FOLDERS = f"""
WITH {SUBMISSIONS}
SELECT coalesce(strftime({to_utc_sql("created_at")}, '%Y-%m'), 'undated') AS folder,
       count(*) AS n_records,
       count(*) FILTER (is_added) AS n_added,
       bool_or(is_added) AS rewritten
FROM (SELECT created_at, false AS is_added FROM jobs UNION ALL SELECT created_at, true FROM inserted)
GROUP BY folder
"""

IMPORT_CSV_EXPORTS = f"""
WITH split AS (
    SELECT line_id, list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM export_lines
    WHERE regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN},){{5}}')
),
records AS (
    SELECT line_id, {job_hash("fields[2]", "fields[3]")} AS job_hash, {to_utc_sql("wall_clock")} AS created_at
    FROM (SELECT *, fields[1] AS source, try_strptime(fields[5], '%Y-%m-%d %H:%M:%S') AS wall_clock FROM split)
    WHERE source != '' AND {format_timestamp_sql("wall_clock")} = fields[5] AND year(wall_clock) > 0
),
saved AS (
    SELECT line_id, {LAST_ID} + row_number() OVER (ORDER BY line_id) AS id
    FROM (SELECT min(line_id) AS line_id FROM records ANTI JOIN jobs USING (job_hash) GROUP BY job_hash)
)
SELECT line_id,
       CASE WHEN line_text = 'Fonte,Título,Empresa,Link,Data' THEN 'header'
            WHEN job_hash IS NULL THEN 'rejected'
            WHEN id IS NULL THEN 'duplicate'
            ELSE 'saved' END AS outcome,
       job_hash, created_at, id
FROM export_lines LEFT JOIN records USING (line_id) LEFT JOIN saved USING (line_id)
"""
