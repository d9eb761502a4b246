-- uses: delivered, labelled_zones
SELECT pulocationid, count(*) AS row_count, label
FROM delivered
LEFT JOIN labelled_zones ON locationid = pulocationid
GROUP BY ALL
