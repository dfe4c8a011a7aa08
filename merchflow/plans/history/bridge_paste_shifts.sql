WITH steps AS (
    SELECT n.extract_date, n.row_no, n.product_id, n.id_web AS new_id, o.id_web AS old_id,
           e.row_no IS NOT NULL AND e.id_web IS NOT DISTINCT FROM n.id_web AS is_restored,
           row_number() OVER (ORDER BY n.extract_date, n.row_no) AS line
    FROM monthly_bridge n
    ASOF JOIN monthly_bridge o ON o.product_id = n.product_id AND o.extract_date < n.extract_date
    ASOF LEFT JOIN monthly_bridge e ON e.product_id = n.product_id AND e.extract_date < o.extract_date
    WHERE o.id_web IS NOT NULL OR n.id_web IS NOT NULL
), changes AS (
    SELECT *, if(direction = 'down', new_id, old_id) AS own_id,
           own_id IS NOT DISTINCT FROM lag(if(direction = 'down', old_id, new_id)) OVER delivery
               AND (own_id IS NOT NULL OR line = lag(line) OVER delivery + 1) AS continues
    FROM (SELECT *, unnest(['down', 'up']) AS direction FROM steps WHERE old_id IS DISTINCT FROM new_id)
    WINDOW delivery AS (PARTITION BY extract_date, direction ORDER BY row_no)
)
SELECT extract_date, direction, first_row_no, max(row_no) AS last_row_no,
       arg_min(product_id, row_no) AS first_product_id, arg_max(product_id, row_no) AS last_product_id,
       count(*) AS products_count, avg(is_restored::INT) > 0.5 AS is_repair
FROM (
    SELECT *,
           max(if(continues, NULL, row_no)) OVER (PARTITION BY extract_date, direction ORDER BY row_no) AS first_row_no
    FROM changes
)
GROUP BY extract_date, direction, first_row_no
HAVING products_count >= 3
