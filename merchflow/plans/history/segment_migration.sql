WITH segments AS (
    SELECT extract_date, dense_rank() OVER (ORDER BY extract_date) AS date_no, product_id,
           if(is_premium, 'premium', 'ordinary') AS segment
    FROM monthly_merged
), dates AS (
    SELECT date_no, extract_date, lag(extract_date) OVER (ORDER BY date_no) AS previous_date
    FROM segments GROUP BY date_no, extract_date
)
SELECT dates.extract_date, coalesce(o.segment, 'absent') AS from_segment, coalesce(n.segment, 'absent') AS to_segment,
       previous_date, count(*) AS products_count
FROM segments o
FULL JOIN segments n ON n.product_id = o.product_id AND n.date_no = o.date_no + 1
JOIN dates ON dates.date_no = coalesce(n.date_no, o.date_no + 1)
WHERE previous_date IS NOT NULL
GROUP BY ALL
