SELECT row_number() OVER (PARTITION BY is_premium ORDER BY price DESC NULLS LAST, product_id) AS record_no,
       product_id, sku, post_title, price, total_sales, stock_quantity, stock_status, price_zscore, is_premium
FROM scored
