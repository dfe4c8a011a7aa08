WITH verdicts AS (
    SELECT extract_date,
           CASE WHEN sources < 3 THEN 'missing_source'
                WHEN count(sku) > count(DISTINCT sku) THEN 'duplicate_sku'
                WHEN count(sku) = 0 THEN 'empty_merge'
                WHEN count(DISTINCT price) = 1 THEN 'no_price_spread'
                ELSE 'released' END AS status,
           count(sku) AS products_count, count(sku) - count(DISTINCT sku) AS duplicate_skus
    FROM (SELECT extract_date, count(DISTINCT source_name) AS sources FROM archived_keys GROUP BY extract_date)
    LEFT JOIN monthly_merged USING (extract_date)
    GROUP BY extract_date, sources
)
SELECT *, (
    SELECT max(extract_date) FROM verdicts WHERE status = 'released' AND extract_date <= month.extract_date
) AS serving_date
FROM verdicts month
