SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS deliveries, count(DISTINCT change_id) AS messages,
       count(DISTINCT change_id) FILTER (coalesce(trim(sku, ' '), '') = '') AS missing_sku,
       count(DISTINCT change_id) FILTER (post_modified IS NULL) AS undated,
       count(DISTINCT change_id) FILTER (sent_at > post_modified + INTERVAL 24 HOUR) AS late_messages
FROM web_changes
GROUP BY hour_start
