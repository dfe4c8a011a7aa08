WITH outcome AS (
    SELECT CASE WHEN count(*) > count(DISTINCT sku) THEN 'duplicate_sku'
                WHEN count(*) = 0 THEN 'empty_merge'
                WHEN count(DISTINCT price) = 1 THEN 'no_price_spread'
                WHEN count(*) FILTER (is_premium) <> 30 THEN 'premium_count' END AS failure,
           CASE WHEN failure = 'duplicate_sku' THEN 3 WHEN failure IS NOT NULL THEN 4 END AS failed_stage
    FROM scored
)
SELECT stage_no, stage_name,
       CASE WHEN stage_no = failed_stage THEN 'failed' WHEN stage_no > failed_stage THEN 'skipped' ELSE 'passed' END
           AS status,
       CASE WHEN stage_no = failed_stage THEN failure END AS failed_check
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS stage_no, unnest(['load', 'clean', 'merge', 'segment', 'export']) AS stage_name
    FROM outcome
)
