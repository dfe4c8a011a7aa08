SELECT product_id, sku, post_title, price, total_sales, stock_quantity, stock_status,
       revenue::DOUBLE AS revenue, price_zscore, is_premium
FROM scored
WHERE (SELECT count(*) = count(DISTINCT sku) AND count(DISTINCT price) <> 1 FROM merged)
