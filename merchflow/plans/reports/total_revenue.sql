SELECT sum(revenue)::DOUBLE AS total_revenue, count(*) AS products_count,
       count(*) - count(revenue) AS products_without_revenue
FROM merged
