-- uses: delivered
SELECT * FROM delivered WHERE vendorid IS NOT NULL
