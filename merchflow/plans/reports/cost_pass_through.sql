WITH rises AS (
    SELECT product_id, price_month, lag(cost) OVER (PARTITION BY product_id ORDER BY price_month) AS old_cost,
           cost AS new_cost
    FROM monthly_costs WHERE cost > 0
    QUALIFY new_cost > old_cost
), selling AS (
    SELECT product_id, extract_date, price FROM monthly_master WHERE price > 0
)
SELECT r.*, b.price AS price_before, min(a.extract_date) AS followed_on, arg_min(a.price, a.extract_date) AS price_after
FROM rises r
ASOF LEFT JOIN selling b ON b.product_id = r.product_id AND b.extract_date < r.price_month
LEFT JOIN selling a ON a.product_id = r.product_id AND a.extract_date >= r.price_month AND a.price > b.price
GROUP BY ALL
