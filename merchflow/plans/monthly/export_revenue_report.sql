SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS record_no,
       product_id, sku, post_title, price, total_sales, revenue::DOUBLE AS revenue
FROM merged
