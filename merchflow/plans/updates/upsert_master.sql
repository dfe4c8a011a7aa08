SELECT product_id, onsale_web, price, stock_quantity, stock_status, change_id AS last_change_id FROM updated_master
