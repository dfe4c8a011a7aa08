WITH readings AS (FROM monthly_listing WHERE total_sales IS NOT NULL)
SELECT n.extract_date, n.sku, o.extract_date AS since_date, n.total_sales,
       o.total_sales::BIGINT - n.total_sales AS units_lost,
       CASE WHEN n.total_sales < 0 THEN 'below_zero'
            WHEN n.total_sales < o.total_sales / 2 THEN 'reset'
            ELSE 'refund' END AS fall_type
FROM readings n ASOF JOIN readings o ON o.sku = n.sku AND o.extract_date < n.extract_date
WHERE n.total_sales < o.total_sales
