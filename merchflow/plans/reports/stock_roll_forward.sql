WITH counted AS (
    SELECT extract_date, product_id, sku, stock_quantity, total_sales::BIGINT AS counter
    FROM monthly_merged JOIN monthly_master USING (extract_date, product_id)
    WHERE stock_quantity IS NOT NULL AND total_sales IS NOT NULL
)
SELECT n.extract_date, n.product_id, n.sku, o.extract_date AS since_date, o.stock_quantity AS opening_stock,
       n.stock_quantity AS closing_stock, n.counter - o.counter AS units_sold,
       units_sold + closing_stock - opening_stock AS net_receipts,
       round(cost::VARCHAR::DECIMAL(26, 10) * net_receipts, 2)::DOUBLE AS receipts_value
FROM counted n
ASOF JOIN counted o ON o.product_id = n.product_id AND o.sku = n.sku AND o.extract_date < n.extract_date
ASOF LEFT JOIN monthly_costs c ON c.product_id = n.product_id AND c.price_month <= n.extract_date
