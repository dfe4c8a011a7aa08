SELECT * FROM (
    SELECT 'raw_erp', product_id::VARCHAR, count(*),
           count(DISTINCT row(onsale_web, price, stock_quantity, stock_status))
    FROM erp_rows GROUP BY product_id
    UNION ALL
    SELECT 'raw_liaison', product_id::VARCHAR, count(*), count(DISTINCT row(id_web))
    FROM bridge_rows GROUP BY product_id
    UNION ALL
    SELECT 'raw_web', sku, count(*), count(DISTINCT row(total_sales, post_title))
    FROM (
        FROM web_rows
        QUALIFY rank() OVER (PARTITION BY sku ORDER BY post_type IS DISTINCT FROM 'product', post_modified DESC) = 1
    )
    GROUP BY sku
) AS contests(source_name, key_value, contenders, variants)
WHERE key_value IS NOT NULL AND variants > 1
