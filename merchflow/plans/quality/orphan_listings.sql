SELECT sku, if(EXISTS (FROM bridge WHERE id_web = sku), 'not_in_master', 'not_in_bridge') AS reason,
       post_type, post_title, total_sales
FROM listing
WHERE sku NOT IN (SELECT sku FROM merged)
