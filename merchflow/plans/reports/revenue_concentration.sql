SELECT product_id, row_number() OVER ranking AS revenue_rank, revenue::DOUBLE AS revenue,
       (sum(revenue) OVER ranking)::DOUBLE AS running_revenue,
       sum(revenue) OVER ranking / sum(revenue) OVER () AS running_share
FROM merged
WHERE revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
