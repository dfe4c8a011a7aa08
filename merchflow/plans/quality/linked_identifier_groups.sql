WITH RECURSIVE links AS (
    SELECT DISTINCT product_id, nullif(trim(id_web, ' '), '') AS id_web
    FROM (SELECT product_id, id_web FROM raw_liaison UNION ALL SELECT product_id, id_web FROM liaison_archive)
    WHERE product_id IS NOT NULL
), lowest(product_id, group_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM links
    UNION ALL
    SELECT links.product_id, min(offers.group_id)
    FROM (SELECT id_web, min(group_id) AS group_id FROM lowest JOIN links USING (product_id) GROUP BY id_web) offers
    JOIN links USING (id_web)
    JOIN recurring.lowest known ON known.product_id = links.product_id AND offers.group_id < known.group_id
    GROUP BY links.product_id
)
SELECT product_id, group_id, group_size, group_web_ids
FROM lowest
JOIN (
    SELECT group_id, count(DISTINCT product_id) AS group_size, count(DISTINCT id_web) AS group_web_ids
    FROM lowest JOIN links USING (product_id) GROUP BY group_id
) USING (group_id)
