-- The cleaned, merged and updated tables that the jobs' statements build on.
WITH
erp_rows AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price, nullif(stock_status, '') AS stock_status) FROM raw_erp
),
bridge_rows AS (
    SELECT * REPLACE (nullif(trim(id_web, ' '), '') AS id_web) FROM raw_liaison
),
web_rows AS (
    SELECT * REPLACE (
        nullif(trim(sku, ' '), '') AS sku,
        if(isnan(average_rating), NULL, average_rating) AS average_rating,
        nullif(tax_status, '') AS tax_status,
        nullif(tax_class, '') AS tax_class,
        nullif(post_content, '') AS post_content,
        nullif(post_title, '') AS post_title,
        nullif(post_excerpt, '') AS post_excerpt,
        nullif(post_status, '') AS post_status,
        nullif(comment_status, '') AS comment_status,
        nullif(ping_status, '') AS ping_status,
        nullif(post_password, '') AS post_password,
        nullif(post_name, '') AS post_name,
        nullif(post_content_filtered, '') AS post_content_filtered,
        nullif(guid, '') AS guid,
        nullif(post_type, '') AS post_type,
        nullif(post_mime_type, '') AS post_mime_type
    )
    FROM raw_web
),
master AS (
    SELECT DISTINCT ON (product_id) * FROM erp_rows WHERE product_id IS NOT NULL ORDER BY row_no
),
bridge AS (
    SELECT DISTINCT ON (product_id) * FROM bridge_rows WHERE product_id IS NOT NULL ORDER BY row_no
),
listing AS (
    SELECT DISTINCT ON (sku) * FROM web_rows WHERE sku IS NOT NULL
    ORDER BY post_type IS DISTINCT FROM 'product', post_modified DESC NULLS LAST, row_no
),
merged AS (
    SELECT master.* EXCLUDE (row_no), id_web, listing.* EXCLUDE (row_no),
           round(price::VARCHAR::DECIMAL(26, 10) * total_sales, 2) AS revenue
    FROM master JOIN bridge USING (product_id) JOIN listing ON sku = id_web
),
scored AS (
    SELECT *,
           CASE WHEN min(price) OVER () < max(price) OVER ()
                THEN (price - avg(price) OVER ()) / stddev_pop(price) OVER () END AS price_zscore,
           coalesce(round(price_zscore, 10) > 2, false) AS is_premium
    FROM merged
),
monthly_master AS (
    SELECT DISTINCT ON (extract_date, product_id)
           * REPLACE (if(isnan(price), NULL, price) AS price, nullif(stock_status, '') AS stock_status)
    FROM erp_archive WHERE product_id IS NOT NULL ORDER BY row_no
),
monthly_bridge AS (
    SELECT DISTINCT ON (extract_date, product_id) * REPLACE (nullif(trim(id_web, ' '), '') AS id_web)
    FROM liaison_archive WHERE product_id IS NOT NULL ORDER BY row_no
),
monthly_listing AS (
    SELECT DISTINCT ON (extract_date, sku) *
    FROM (SELECT * REPLACE (trim(sku, ' ') AS sku) FROM web_archive) WHERE sku <> ''
    ORDER BY post_type IS DISTINCT FROM 'product', post_modified DESC NULLS LAST, row_no
),
monthly_merged AS (
    SELECT m.extract_date, product_id, sku, price, total_sales,
           round(price::VARCHAR::DECIMAL(26, 10) * total_sales, 2) AS revenue,
           coalesce(min(price) OVER month < max(price) OVER month
                    AND round((price - avg(price) OVER month) / stddev_pop(price) OVER month, 10) > 2, false)
               AS is_premium
    FROM monthly_master m
    JOIN monthly_bridge USING (extract_date, product_id)
    JOIN monthly_listing l ON l.extract_date = m.extract_date AND sku = id_web
    WINDOW month AS (PARTITION BY m.extract_date)
),
monthly_costs AS (
    SELECT DISTINCT ON (product_id, price_month) product_id, price_month, purchase_price AS cost
    FROM purchase_prices WHERE product_id IS NOT NULL AND NOT isnan(purchase_price) ORDER BY row_no
),
archived_keys AS (
    SELECT 'erp_archive' AS source_name, extract_date, product_id::VARCHAR AS key FROM erp_archive
    UNION ALL SELECT 'liaison_archive', extract_date, product_id::VARCHAR FROM liaison_archive
    UNION ALL SELECT 'web_archive', extract_date, nullif(trim(sku, ' '), '') FROM web_archive
),
erp_messages AS (
    SELECT DISTINCT * REPLACE (
        coalesce(is_deleted, false) AS is_deleted,
        if(isnan(price), NULL, price) AS price,
        nullif(stock_status, '') AS stock_status
    )
    FROM erp_changes WHERE product_id IS NOT NULL
),
web_messages AS (
    SELECT DISTINCT * REPLACE (
        trim(sku, ' ') AS sku, nullif(post_type, '') AS post_type, nullif(post_title, '') AS post_title
    )
    FROM web_changes WHERE trim(sku, ' ') <> ''
),
updated_master AS (
    SELECT * FROM (
        SELECT DISTINCT ON (product_id) * FROM (FROM master UNION ALL BY NAME FROM erp_messages)
        ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) WHERE is_deleted IS NOT TRUE
),
updated_listing AS (
    SELECT DISTINCT ON (sku) * FROM (FROM web_rows WHERE sku IS NOT NULL UNION ALL BY NAME FROM web_messages)
    ORDER BY post_type IS DISTINCT FROM 'product', post_modified DESC NULLS LAST, change_id DESC NULLS LAST, row_no
),
updated_merged AS (
    SELECT product_id, sku, post_title, price, total_sales,
           round(price::VARCHAR::DECIMAL(26, 10) * total_sales, 2) AS revenue
    FROM updated_master JOIN bridge USING (product_id) JOIN updated_listing ON sku = id_web
),
data_lines AS (
    SELECT *, string_split(line_text, ';') AS cells FROM erp_files
    WHERE trim(line_text, ' ') <> '' AND line_text <> 'product_id;onsale_web;price;stock_quantity;stock_status'
),
number_cells AS (
    SELECT row_no, file_name, place, name,
           nullif(trim(cells[place], ' '), '') AS cell,
           try_cast(regexp_extract(cell, '[0-9]+') AS HUGEINT) AS whole,
           rtrim(split_part(cell, '.', 2), '0') AS fraction,
           if(cell LIKE '-%', -1, 1) * (whole + (fraction > '5' OR fraction = '5' AND whole % 2 = 1)::INT) AS rounded,
           cell IS NOT NULL AND NOT (
               regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
               AND (name = 'price' OR coalesce(rounded BETWEEN -largest - 1 AND largest, false))
           ) AS is_bad
    FROM (
        SELECT *, unnest([1, 2, 3, 4]) AS place,
               unnest(['product_id', 'onsale_web', 'price', 'stock_quantity']) AS name,
               unnest([9223372036854775807, 2147483647, NULL, 2147483647]) AS largest
        FROM data_lines WHERE len(cells) = 5
    )
),
judged_lines AS (
    SELECT row_no, file_name, any_value(cells[5]) AS status_cell,
           if(count(place) = 0, 'cell_count', arg_min(name, place) FILTER (is_bad)) AS reject_reason,
           list(rounded ORDER BY place) AS numbers, max(cell) FILTER (name = 'price') AS price_cell
    FROM data_lines LEFT JOIN number_cells USING (row_no, file_name)
    GROUP BY row_no, file_name
),
accepted_lines AS (
    SELECT row_no, file_name, try_cast(numbers[1] AS BIGINT) AS product_id, numbers[2]::INT AS onsale_web,
           price_cell::DOUBLE AS price, numbers[4]::INT AS stock_quantity,
           nullif(trim(status_cell, ' '), '') AS stock_status
    FROM judged_lines WHERE reject_reason IS NULL
)
