SELECT product_id,
       CASE WHEN o.sku IS NULL THEN 'inserted' WHEN n.sku IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       o.revenue::DOUBLE AS old_revenue, n.revenue::DOUBLE AS new_revenue
FROM merged o FULL JOIN updated_merged n USING (product_id)
WHERE change_type <> 'updated' OR o.revenue IS DISTINCT FROM n.revenue
