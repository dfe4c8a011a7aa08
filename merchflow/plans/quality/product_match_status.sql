SELECT product_id,
       CASE WHEN bridge.row_no IS NULL THEN 'no_bridge_row'
            WHEN id_web IS NULL THEN 'blank_id_web'
            WHEN id_web NOT IN (SELECT sku FROM listing) THEN 'no_listing'
            ELSE 'matched' END AS match_status,
       id_web, onsale_web, price
FROM master LEFT JOIN bridge USING (product_id)
