WITH wines AS (
    SELECT total_sales, revenue, regexp_extract_all(lower(nfc_normalize(post_title)), '[\p{L}0-9]+') AS words,
           coalesce([word FOR word IN words IF word IN ('rouge', 'blanc', 'rosé', 'pétillant')][-1], 'unknown') AS hue,
           coalesce([word FOR word IN words IF regexp_full_match(word, '(19|20)[0-9]{2}')][-1], 'unknown') AS harvest
    FROM merged
)
SELECT coalesce(hue, 'all') AS colour, coalesce(harvest, 'all') AS vintage, count(*) AS products_count,
       sum(total_sales)::BIGINT AS units_sold, sum(revenue)::DOUBLE AS revenue
FROM wines
GROUP BY CUBE (hue, harvest)
HAVING products_count > 0
