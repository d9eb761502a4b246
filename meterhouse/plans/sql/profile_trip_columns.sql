WITH cells AS (
    SELECT 'green' AS service, *
    FROM (SELECT file_month, COLUMNS(* EXCLUDE (file_month))::TEXT FROM green_tripdata)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
    UNION ALL
    SELECT 'yellow', *
    FROM (SELECT file_month, COLUMNS(* EXCLUDE (file_month))::TEXT FROM yellow_tripdata)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
), typed AS (
    SELECT *,
           if(column_name SIMILAR TO '.*(datetime|flag)', NULL, value)::DOUBLE AS number,
           if(column_name LIKE '%datetime', value, NULL)::TIMESTAMP AS time
    FROM cells
)
SELECT service, file_month, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT number) + count(DISTINCT value) FILTER (number IS NULL) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number,
       min(time) AS min_time, max(time) AS max_time
FROM typed
GROUP BY ALL
