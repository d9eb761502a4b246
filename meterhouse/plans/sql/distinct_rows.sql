-- uses: delivered
SELECT DISTINCT * EXCLUDE (file_month) FROM delivered
