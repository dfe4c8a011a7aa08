SELECT product_id, year(post_date)::INT AS listing_year, price, count(price) OVER peers AS peer_count,
       CASE WHEN min(price) OVER peers < max(price) OVER peers
            THEN round((price - avg(price) OVER peers) / stddev_pop(price) OVER peers, 6) END AS peer_zscore,
       coalesce(peer_zscore > 2, false) AS is_premium_in_year
FROM merged
WINDOW peers AS (PARTITION BY year(post_date))
