WITH RECURSIVE kept(round_no, product_id, price) AS (
    SELECT 1, product_id, price FROM merged WHERE price IS NOT NULL
    UNION ALL
    SELECT round_no + 1, product_id, price
    FROM (
        SELECT *, min(price) OVER () < max(price) OVER ()
                  AND round(abs(price - avg(price) OVER ()) / stddev_pop(price) OVER (), 10) > 3 AS is_extreme
        FROM kept
    )
    QUALIFY bool_or(is_extreme) OVER () AND NOT is_extreme
), fates AS (
    SELECT product_id, nullif(max(round_no), (SELECT max(round_no) FROM kept)) AS removed_in_round
    FROM kept GROUP BY product_id
)
SELECT product_id, price, removed_in_round,
       CASE WHEN min(kept_price) OVER () < max(kept_price) OVER ()
            THEN (price - avg(kept_price) OVER ()) / stddev_pop(kept_price) OVER () END AS robust_zscore,
       coalesce(round(robust_zscore, 10) > 2, false) AS is_premium
FROM (SELECT *, if(removed_in_round IS NULL, price, NULL) AS kept_price FROM merged LEFT JOIN fates USING (product_id))
