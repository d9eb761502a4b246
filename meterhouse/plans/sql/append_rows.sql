-- uses: delivered
SELECT * FROM delivered
