-- uses: delivered
SELECT column_name,
       CASE totals.type
           WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
               ELSE lower(totals.type)
       END AS data_type,
       totals.row_count,
       totals.row_count - totals.filled AS null_count,
       if(data_type IN ('bigint', 'double'), totals.total, NULL) AS value_sum
FROM (
    SELECT {
        'type': typeof(any_value(COLUMNS(*))),
        'row_count': count(*),
        'filled': count(COLUMNS(*)),
        'total': sum(try_cast(COLUMNS(*)::TEXT AS DOUBLE))
    }
    FROM delivered
)
UNPIVOT (totals FOR column_name IN (COLUMNS(*)))
