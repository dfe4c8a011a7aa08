SELECT * FROM web_rows WHERE sku IS NOT NULL
