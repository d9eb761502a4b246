-- Prices are summed as whole billionths, so that the mean is exact.
-- uses: keep_product_keys
SELECT brand,
       sign(sum(units)) * ((abs(sum(units)) + 5000000 * count(units)) // (10000000 * count(units)))
           / 100
           AS avg_price
FROM (
    SELECT brand,
           (if(price SIMILAR TO '-?(\d+\.?\d*|\.\d+)', price, NULL)::DECIMAL(28,
               9) * 1000000000)::HUGEINT
               AS units
    FROM keep_product_keys
)
GROUP BY brand
ORDER BY avg_price DESC
