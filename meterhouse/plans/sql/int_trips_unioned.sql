-- uses: stg_green_tripdata, stg_yellow_tripdata
SELECT * FROM stg_green_tripdata
UNION ALL BY NAME
SELECT * FROM stg_yellow_tripdata
