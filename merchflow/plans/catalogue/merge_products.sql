SELECT product_id, id_web, sku, onsale_web, price, stock_quantity, stock_status,
       total_sales, post_title, post_name, post_type, post_date, post_modified
FROM merged
