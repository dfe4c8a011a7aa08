SELECT (grouping(onsale_web) + grouping(stock_status))::INT AS total_level, onsale_web, stock_status,
       count(*) AS products_count, sum(stock_quantity)::BIGINT AS stock_units,
       round(sum(price::VARCHAR::DECIMAL(26, 10) * stock_quantity), 2)::DOUBLE AS stock_value
FROM master
GROUP BY ROLLUP (onsale_web, stock_status)
HAVING count(*) > 0
