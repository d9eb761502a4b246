-- uses: csv_to_parquet, infer_csv_schemas
WITH cells AS (
    SELECT *
    FROM file_cells
    JOIN infer_csv_schemas USING (file_name, position)
    WHERE file_name IN (SELECT file_name FROM csv_to_parquet WHERE row_count > 0)
), columns AS (
    SELECT service, lower(column_name) AS column_name, list_sort(list(DISTINCT data_type)) AS types,
           count(text) AS filled, sum(try_cast(text AS DOUBLE)) AS total
    FROM cells
    GROUP BY ALL
)
SELECT service, column_name,
       CASE WHEN len(types) = 1 THEN types[1]
            WHEN types = ['bigint', 'double'] THEN 'double'
            ELSE 'string' END AS data_type,
       row_count,
       row_count - filled AS null_count,
       if(data_type IN ('bigint', 'double'), total, NULL) AS value_sum
FROM columns
JOIN (SELECT service, count(DISTINCT line_id) AS row_count FROM cells GROUP BY ALL) USING (service)
