WITH dates AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date DESC) AS age FROM web_archive GROUP BY extract_date
), gaps AS (
    SELECT n.age, o.age AS since_age,
           datediff('month', o.extract_date, n.extract_date)
               + if(n.extract_date = last_day(n.extract_date) AND o.extract_date = last_day(o.extract_date), 0,
                    (day(n.extract_date) - day(o.extract_date)) / 31) AS months
    FROM dates n JOIN dates o ON o.age > n.age
), readings AS (
    SELECT sku, age, total_sales::BIGINT AS counter, lag(age) OVER history AS since_age,
           counter < greatest(lag(total_sales) OVER history, 0) AS has_fallen
    FROM monthly_listing JOIN dates USING (extract_date) WHERE total_sales IS NOT NULL
    WINDOW history AS (PARTITION BY sku ORDER BY extract_date)
), rates AS (
    SELECT n.sku, avg((n.counter - o.counter) / months) AS monthly_units
    FROM readings n JOIN gaps USING (age, since_age) JOIN readings o ON o.sku = n.sku AND o.age = n.since_age
    WHERE NOT (o.has_fallen OR n.has_fallen) AND n.sku IN (SELECT sku FROM readings WHERE age = 1)
    GROUP BY n.sku
    UNION ALL
    SELECT sku, max(total_sales) / (SELECT months FROM gaps WHERE age = 1 AND since_age = 2)
    FROM monthly_listing JOIN dates USING (extract_date)
    GROUP BY sku
    HAVING max(age) = 1 AND max(total_sales) >= 0
)
SELECT product_id, sku, stock_quantity, monthly_units,
       if(stock_quantity < 0, 0, stock_quantity) / nullif(monthly_units, 0) AS months_of_cover,
       CASE WHEN stock_quantity <= 0 THEN 'sold_out'
            WHEN stock_quantity IS NULL OR monthly_units IS NULL THEN 'unknown'
            WHEN monthly_units = 0 THEN 'dormant'
            WHEN months_of_cover < 2 THEN 'reorder'
            ELSE 'covered' END AS outlook
FROM merged LEFT JOIN rates USING (sku)
