SELECT CASE WHEN counted = 1 THEN 'counted_once'
            WHEN counted > 1 THEN 'counted_repeatedly'
            WHEN counted = 0 THEN 'unpriced'
            WHEN id_web IS NOT NULL THEN 'not_in_master'
            ELSE 'not_in_bridge' END AS outcome,
       count(*) AS listings, coalesce(sum(total_sales), 0)::BIGINT AS shop_units,
       coalesce(sum(total_sales * counted), 0)::BIGINT AS reported_units
FROM listing
LEFT JOIN (SELECT sku, count(price) AS counted FROM merged GROUP BY sku) USING (sku)
LEFT JOIN (SELECT DISTINCT id_web FROM bridge) ON id_web = sku
GROUP BY outcome
