SELECT m.extract_date, product_id, m.sku, earlier.extract_date AS since_date,
       m.total_sales::BIGINT - earlier.total_sales AS units_sold, price,
       round(price::VARCHAR::DECIMAL(26, 10) * units_sold, 2)::DOUBLE AS period_revenue
FROM monthly_merged m
ASOF JOIN (FROM monthly_listing WHERE total_sales IS NOT NULL) earlier
    ON earlier.sku = m.sku AND earlier.extract_date < m.extract_date
WHERE m.total_sales IS NOT NULL
