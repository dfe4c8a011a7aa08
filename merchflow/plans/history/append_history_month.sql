SELECT extract_date, product_id, sku, price, total_sales, revenue::DOUBLE AS revenue
FROM monthly_merged WHERE extract_date <> DATE '2026-07-15'
UNION ALL
SELECT DATE '2026-07-15', product_id, sku, price, total_sales, revenue::DOUBLE FROM merged
