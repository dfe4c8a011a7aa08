WITH dates AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS date_no FROM erp_archive GROUP BY extract_date
), runs AS (
    SELECT product_id, price, min(extract_date) AS valid_from, max(date_no) AS last_no
    FROM (
        SELECT *, date_no - row_number() OVER (PARTITION BY product_id, price ORDER BY date_no) AS island
        FROM monthly_master JOIN dates USING (extract_date)
    )
    GROUP BY product_id, price, island
)
SELECT product_id, valid_from, extract_date AS valid_to,
       row_number() OVER (PARTITION BY product_id ORDER BY valid_from)::INT AS version_no, price
FROM runs LEFT JOIN dates ON date_no = last_no + 1
