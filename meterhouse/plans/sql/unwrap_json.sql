-- uses: feed_products
SELECT response_id, count(*) AS product_count FROM feed_products GROUP BY ALL
