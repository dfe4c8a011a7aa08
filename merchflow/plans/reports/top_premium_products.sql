SELECT row_number() OVER (ORDER BY price DESC, product_id)::INT AS rank_no,
       product_id, sku, post_title, price, round(price_zscore, 2) AS price_zscore
FROM scored
WHERE is_premium
QUALIFY rank_no <= 10
