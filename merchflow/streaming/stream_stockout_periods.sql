WITH states AS (
    SELECT product_id, changed_at,
           CASE WHEN is_deleted THEN 'removed' WHEN stock_quantity <= 0 THEN 'out' ELSE 'restocked' END AS state,
           row_number() OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST, change_id) AS place
    FROM (FROM master UNION ALL BY NAME FROM erp_messages)
    WHERE is_deleted OR stock_quantity IS NOT NULL
), starts AS (
    SELECT * FROM states
    QUALIFY state = 'out' AND lag(state) OVER (PARTITION BY product_id ORDER BY place) IS DISTINCT FROM 'out'
)
SELECT s.product_id, (row_number() OVER (PARTITION BY s.product_id ORDER BY s.place))::INT AS period_no,
       s.changed_at AS started_at, e.changed_at AS ended_at, e.state AS end_reason
FROM starts s ASOF LEFT JOIN (FROM states WHERE state <> 'out') e ON e.product_id = s.product_id AND s.place < e.place
