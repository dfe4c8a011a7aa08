SELECT product_id, rule_name, onsale_web, stock_quantity, stock_status
FROM (
    SELECT *, 'missing_stock' AS rule_name FROM master WHERE stock_quantity IS NULL
    UNION ALL SELECT *, 'negative_stock' FROM master WHERE stock_quantity < 0
    UNION ALL SELECT *, 'in_stock_without_bottles' FROM master WHERE stock_status = 'instock' AND stock_quantity <= 0
    UNION ALL SELECT *, 'out_of_stock_with_bottles' FROM master WHERE stock_status = 'outofstock' AND stock_quantity > 0
    UNION ALL SELECT *, 'unknown_status' FROM master
    WHERE coalesce(stock_status, '') NOT IN ('instock', 'outofstock', 'onbackorder')
)
