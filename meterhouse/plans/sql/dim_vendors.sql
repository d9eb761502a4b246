-- uses: delivered
SELECT DISTINCT
       vendorid AS vendor_id,
       CASE vendorid
           WHEN 1 THEN 'Creative Mobile Technologies'
           WHEN 2 THEN 'VeriFone Inc.'
           WHEN 4 THEN 'Unknown Vendor'
       END AS vendor_name
FROM delivered
WHERE vendorid IS NOT NULL
