SELECT product_id, id_web, count(*) OVER same AS sharing_products,
       count(*) FILTER (in_master) OVER same AS sharing_in_master, in_master, has_listing
FROM (
    SELECT *, product_id IN (SELECT product_id FROM master) AS in_master,
           id_web IN (SELECT sku FROM listing) AS has_listing
    FROM bridge WHERE id_web IS NOT NULL
)
WINDOW same AS (PARTITION BY id_web)
QUALIFY sharing_products > 1
