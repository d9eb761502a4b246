-- uses: delivered
SELECT service, file_month, vendorid,
       count(*) AS row_count,
       count(*) - count(difference) AS unchecked_rows,
       count(*) FILTER (difference != 0) AS mismatched_rows,
       sum(difference)::DECIMAL(28, 3) AS net_difference,
       max(abs(difference))::DECIMAL(28, 3) AS max_difference
FROM (
    SELECT *,
           total_amount::TEXT::DECIMAL(18, 3) - list_sum([
               coalesce(charge, 0)::TEXT::DECIMAL(18, 3)
               FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                              improvement_surcharge, congestion_surcharge]
           ]) AS difference
    FROM delivered
)
GROUP BY ALL
