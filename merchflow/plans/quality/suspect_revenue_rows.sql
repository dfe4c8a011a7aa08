SELECT product_id, rule_name, sku, revenue::DOUBLE AS revenue
FROM (
    SELECT *, 'missing_price' AS rule_name FROM merged WHERE price IS NULL
    UNION ALL SELECT *, 'price_not_positive' FROM merged WHERE price <= 0
    UNION ALL SELECT *, 'missing_sales' FROM merged WHERE total_sales IS NULL
    UNION ALL SELECT *, 'negative_sales' FROM merged WHERE total_sales < 0
    UNION ALL SELECT *, 'not_a_product_post' FROM merged WHERE post_type IS DISTINCT FROM 'product'
)
