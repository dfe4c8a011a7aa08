WITH forms AS (
    SELECT id, nullif(ltrim(regexp_replace(translate(
               regexp_replace(id, '[ \t\x{00A0}\x{200B}]', '', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ), '\.0$', ''), '0'), '') AS form
    FROM (SELECT id_web AS id FROM bridge UNION SELECT sku FROM listing)
)
SELECT product_id, id_web, min(sku) AS suggested_sku, count(*) AS candidates
FROM master
JOIN bridge USING (product_id)
JOIN forms own ON own.id = id_web
JOIN forms other ON other.form = own.form
JOIN listing ON sku = other.id
WHERE id_web NOT IN (SELECT sku FROM listing) AND sku NOT IN (SELECT sku FROM merged)
GROUP BY product_id, id_web
