SELECT extract_date, sum(revenue)::DOUBLE AS total_revenue, count(*) AS products_count,
       count(*) FILTER (is_premium) AS premium_count, count(*) FILTER (NOT is_premium) AS ordinary_count
FROM monthly_merged
GROUP BY extract_date
