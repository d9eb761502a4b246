-- uses: scan_product_json
SELECT product_id, if(json_exists(product, '$.brand'), brand, 'N/A') AS brand, price, fetched_at,
       count(*) OVER (PARTITION BY product_id) AS times_seen
FROM scan_product_json
JOIN feed_products USING (response_id, position)
WHERE product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id ORDER BY fetched_at DESC, response_id DESC, position DESC
)
