WITH counts AS (
    SELECT count(*) AS products, count(*) FILTER (is_premium) AS above_two,
           count(*) FILTER (round(price_zscore, 10) > 3) AS above_three
    FROM scored
), attempts AS (
    SELECT *, if(attempt = 1, above_two, above_three) AS premium, attempt IN (1, 4) OR above_three = 30 AS passes
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM counts)
)
SELECT attempt, if(attempt = 1, 2, 3)::DOUBLE AS threshold, if(passes, NULL, 'premium_count') AS failed_check,
       if(passes, products, NULL) AS report_rows, if(passes, premium, NULL) AS premium_rows,
       if(passes, products - premium, NULL) AS ordinary_rows
FROM attempts
