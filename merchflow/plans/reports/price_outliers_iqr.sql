SELECT product_id, price, if(price < lower_fence, 'low', 'high') AS side, lower_fence, upper_fence, is_premium
FROM (
    SELECT *, quantile_cont(price, 0.25) OVER () AS q1, quantile_cont(price, 0.75) OVER () AS q3,
           round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence
    FROM scored
)
WHERE price NOT BETWEEN lower_fence AND upper_fence
