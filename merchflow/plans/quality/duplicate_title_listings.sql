SELECT sku, post_title, min(sku) OVER same AS group_sku, count(*) OVER same AS group_size,
       (sum(total_sales) OVER same)::BIGINT AS group_sales
FROM (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(post_title)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS title
    FROM listing
)
WHERE title <> ''
WINDOW same AS (PARTITION BY title)
QUALIFY group_size > 1
