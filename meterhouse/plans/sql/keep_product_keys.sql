-- uses: feed_products
SELECT response_id, position, texts[1] AS brand, texts[2] AS price, texts[3] AS category
FROM (
    SELECT *, [
        CASE WHEN NOT json_exists(product, key) THEN 'N/A'
             WHEN json_type(product, key) = 'DOUBLE'
                 THEN regexp_replace(product ->> key, '\.0$', '')
             ELSE product ->> key END
        FOR key IN ['$.brand', '$.price', '$.category']
    ] AS texts
    FROM feed_products
)
