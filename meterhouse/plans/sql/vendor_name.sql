-- uses: dim_vendors
SELECT vendorid, count(*) AS row_count, vendor_name
FROM delivered
LEFT JOIN dim_vendors ON vendor_id = vendorid
GROUP BY ALL
