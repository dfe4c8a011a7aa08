SELECT sku, post_type, post_title, total_sales, post_modified, change_id AS last_change_id FROM updated_listing
