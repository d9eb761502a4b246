-- uses: infer_csv_schemas
WITH pairs AS (
    SELECT file_name, lag(file_name) OVER (PARTITION BY service ORDER BY file_month)
        AS previous_file
    FROM trip_files
    QUALIFY previous_file IS NOT NULL
), sides AS (
    SELECT pairs.file_name, previous_file, lower(column_name) AS column_name,
           any_value(seen) FILTER (seen.file_name = previous_file) AS old,
           any_value(seen) FILTER (seen.file_name = pairs.file_name) AS new
    FROM pairs
    JOIN infer_csv_schemas AS seen ON seen.file_name IN (pairs.file_name, previous_file)
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT file_name, column_name,
           unnest([
               if(old IS NULL, 'added', NULL),
               if(new IS NULL, 'dropped', NULL),
               if(old.position != new.position, 'moved', NULL),
               if(old.data_type != new.data_type AND least(old.value_count, new.value_count) > 0,
                  'retyped', NULL)
           ]) AS change,
           previous_file, old.position AS old_position, new.position AS new_position,
           old.data_type AS old_type, new.data_type AS new_type
    FROM sides
)
WHERE change IS NOT NULL
