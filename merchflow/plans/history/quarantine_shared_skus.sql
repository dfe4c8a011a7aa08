SELECT extract_date, count(*) FILTER (sharers = 1) AS published_products,
       count(*) FILTER (sharers > 1) AS quarantined_products,
       count(DISTINCT sku) FILTER (sharers > 1) AS quarantined_skus,
       coalesce(sum(revenue) FILTER (sharers = 1), 0)::DOUBLE AS published_revenue,
       coalesce(sum(revenue) FILTER (sharers > 1), 0)::DOUBLE AS quarantined_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY extract_date, sku) AS sharers FROM monthly_merged)
GROUP BY extract_date
