WITH earners AS (
    SELECT extract_date, dense_rank() OVER (ORDER BY extract_date) AS date_no, product_id,
           price::VARCHAR::DECIMAL(26, 10) AS price, total_sales::BIGINT AS sales
    FROM monthly_merged WHERE revenue IS NOT NULL
), dates AS (
    SELECT date_no, extract_date, lag(extract_date) OVER (ORDER BY date_no) AS previous_date
    FROM earners GROUP BY date_no, extract_date
), effects AS (
    SELECT coalesce(n.date_no, o.date_no + 1) AS date_no,
           round(coalesce(sum((n.price - o.price) * o.sales), 0), 2) AS price_effect,
           round(coalesce(sum((n.sales - o.sales) * n.price), 0), 2) AS sales_effect,
           round(coalesce(sum(n.price * n.sales) FILTER (o.price IS NULL), 0), 2) AS gained_revenue,
           round(coalesce(sum(o.price * o.sales) FILTER (n.price IS NULL), 0), 2) AS lost_revenue
    FROM earners o FULL JOIN earners n ON n.product_id = o.product_id AND n.date_no = o.date_no + 1
    GROUP BY 1
)
SELECT extract_date, previous_date, COLUMNS('_effect|_revenue')::DOUBLE,
       (price_effect + sales_effect + gained_revenue - lost_revenue)::DOUBLE AS revenue_change
FROM effects JOIN dates USING (date_no)
WHERE date_no > 1
