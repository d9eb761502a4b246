SELECT * FROM green_tripdata
UNION ALL BY NAME
SELECT * FROM yellow_tripdata
