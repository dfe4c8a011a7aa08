WITH cutoffs AS (
    SELECT threshold, mean + threshold * deviation AS price_cutoff
    FROM (
        SELECT avg(price) AS mean, stddev_pop(price) AS deviation, unnest([1, 1.5, 2, 2.5, 3])::DOUBLE AS threshold
        FROM merged
    )
)
SELECT threshold, price_cutoff, count(product_id) AS premium_count, coalesce(sum(revenue), 0)::DOUBLE AS premium_revenue
FROM cutoffs LEFT JOIN scored ON round(price_zscore, 10) > threshold
GROUP BY threshold, price_cutoff
