SELECT column_name, delivered, try_cast(delivered AS INT) AS staged, count(*) AS row_count
FROM green_tripdata
UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (ratecodeid, trip_type, payment_type))
GROUP BY ALL
