SELECT product_id, sku, post_title, price, total_sales, revenue::DOUBLE AS revenue
FROM merged
WHERE (SELECT count(*) = count(DISTINCT sku) FROM merged)
