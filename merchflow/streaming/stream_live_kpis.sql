SELECT sum(revenue)::DOUBLE AS total_revenue, count(*) AS products_count,
       count(*) FILTER (round(score, 10) > 2) AS premium_count, products_count - premium_count AS ordinary_count
FROM (SELECT *, (price - avg(price) OVER ()) / nullif(stddev_pop(price) OVER (), 0) AS score FROM updated_merged)
