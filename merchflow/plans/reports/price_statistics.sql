SELECT count(*) AS products_count, count(price) AS priced_count,
       avg(price) AS mean_price, stddev_pop(price) AS std_price,
       min(price) AS min_price, max(price) AS max_price, mean_price + 2 * std_price AS premium_cutoff
FROM merged
