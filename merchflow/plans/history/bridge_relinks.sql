SELECT n.extract_date, n.product_id, o.extract_date AS previous_date,
       CASE WHEN o.id_web IS NULL THEN 'linked' WHEN n.id_web IS NULL THEN 'unlinked' ELSE 'relinked' END
           AS change_type,
       o.id_web AS old_id_web, n.id_web AS new_id_web,
       (SELECT min(product_id) FROM monthly_bridge h WHERE h.extract_date = o.extract_date AND h.id_web = n.id_web)
           AS previous_holder
FROM monthly_bridge n ASOF JOIN monthly_bridge o ON o.product_id = n.product_id AND o.extract_date < n.extract_date
WHERE o.id_web IS DISTINCT FROM n.id_web
