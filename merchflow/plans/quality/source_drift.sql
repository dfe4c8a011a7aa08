WITH grid AS (
    SELECT extract_date, unnest(['erp_archive', 'liaison_archive', 'web_archive']) AS source_name
    FROM (SELECT DISTINCT extract_date FROM archived_keys)
), sizes AS (
    SELECT source_name, extract_date, count(k.source_name) AS row_count, row_count - count(key) AS missing_keys
    FROM grid LEFT JOIN archived_keys k USING (source_name, extract_date)
    GROUP BY source_name, extract_date
)
SELECT *, missing_keys / nullif(row_count, 0) AS missing_share,
       lag(row_count) OVER (PARTITION BY source_name ORDER BY extract_date) AS previous_row_count,
       (row_count - previous_row_count) / nullif(previous_row_count, 0) AS row_change,
       row_count = 0 OR coalesce(10 * abs(row_count - previous_row_count) > previous_row_count, false) AS has_drifted
FROM sizes
