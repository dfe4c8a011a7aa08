SELECT product_id, price, usual_price, months_seen, round(log10(price / usual_price))::INT AS shifted_places,
       if(shifted_places > 0, price / 10 ** shifted_places, price * 10 ** -shifted_places) AS suggested_price
FROM (FROM master WHERE price > 0)
JOIN (
    SELECT product_id, quantile_disc(price, 0.5) AS usual_price, count(*) AS months_seen
    FROM monthly_master WHERE price > 0 GROUP BY product_id
) USING (product_id)
WHERE shifted_places <> 0 AND suggested_price / usual_price BETWEEN 1 / 1.5 AND 1.5
