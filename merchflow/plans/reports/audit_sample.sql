SELECT product_id, if(is_premium, 'premium', 'ordinary') AS segment, sku, price, total_sales,
       size / least(size, 100) AS sample_weight
FROM (SELECT *, count(*) OVER (PARTITION BY is_premium) AS size FROM scored)
QUALIFY row_number() OVER (PARTITION BY is_premium ORDER BY sha256(product_id::VARCHAR)) <= 100
