SELECT sku AS clean_sku, * EXCLUDE (row_no, sku) FROM listing
