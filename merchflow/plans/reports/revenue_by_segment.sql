SELECT if(is_premium, 'premium', 'ordinary') AS segment, count(*) AS products_count,
       sum(total_sales)::BIGINT AS units_sold, sum(revenue)::DOUBLE AS segment_revenue, avg(price) AS mean_price,
       sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share
FROM scored
GROUP BY is_premium
