WITH costs AS (
    SELECT DISTINCT ON (product_id) * FROM monthly_costs WHERE price_month <= DATE '2026-07-15'
    ORDER BY price_month DESC
), margins AS (
    SELECT if(is_premium, 'premium', 'ordinary') AS segment, product_id, revenue,
           round(cost::VARCHAR::DECIMAL(26, 10) * total_sales, 2) AS purchase_cost, revenue - purchase_cost AS margin
    FROM scored LEFT JOIN costs USING (product_id)
)
SELECT segment, product_id, revenue::DOUBLE AS revenue, purchase_cost::DOUBLE AS purchase_cost,
       margin::DOUBLE AS gross_margin
FROM margins
UNION ALL
SELECT segment, NULL, sum(purchase_cost + margin)::DOUBLE, sum(revenue - margin)::DOUBLE, sum(margin)::DOUBLE
FROM margins
GROUP BY segment
