-- uses: dim_vendors
SELECT * FROM dim_vendors
