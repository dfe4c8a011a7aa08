WITH month AS (
    SELECT product_id, price, is_premium, avg(price) OVER () + 2 * stddev_pop(price) OVER () AS cutoff FROM scored
)
SELECT change_id, product_id, changed_at, month.price AS monthly_price, message.price AS new_price,
       if(message.price > cutoff, 'premium', 'ordinary') AS new_segment
FROM erp_messages message JOIN month USING (product_id)
WHERE NOT is_deleted AND (message.price > cutoff) <> is_premium
