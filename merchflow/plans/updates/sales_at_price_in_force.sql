WITH sales AS (
    SELECT sku, post_modified AS sold_at,
           total_sales::BIGINT - lag(total_sales) OVER (PARTITION BY sku ORDER BY post_modified, change_id) AS units
    FROM web_messages
    WHERE post_type = 'product' AND total_sales IS NOT NULL AND post_modified IS NOT NULL
    QUALIFY units IS NOT NULL
), prices AS (
    SELECT DISTINCT ON (product_id, changed_at) product_id, changed_at, price
    FROM erp_messages WHERE price IS NOT NULL AND NOT is_deleted ORDER BY change_id DESC
)
SELECT merged.product_id, sum(units)::BIGINT AS units_sold,
       round(sum(units * coalesce(prices.price, merged.price)::VARCHAR::DECIMAL(26, 10)), 2)::DOUBLE AS revenue
FROM merged
JOIN sales USING (sku)
ASOF LEFT JOIN prices ON prices.product_id = merged.product_id AND changed_at <= sold_at
GROUP BY merged.product_id
