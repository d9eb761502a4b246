-- uses: fact_trips
SELECT trip_id, copy.service_type,
       count(*) AS row_count,
       concat_ws(',',
           if(count(DISTINCT [copy.ehail_fee]) > 1, 'ehail_fee', NULL),
           if(count(DISTINCT [copy.extra]) > 1, 'extra', NULL),
           if(count(DISTINCT [copy.improvement_surcharge]) > 1, 'improvement_surcharge', NULL),
           if(count(DISTINCT [copy.mta_tax]) > 1, 'mta_tax', NULL),
           if(count(DISTINCT [copy.payment_type]) > 1, 'payment_type', NULL),
           if(count(DISTINCT [copy.rate_code_id]) > 1, 'rate_code_id', NULL),
           if(count(DISTINCT [copy.store_and_fwd_flag]) > 1, 'store_and_fwd_flag', NULL),
           if(count(DISTINCT [copy.tip_amount]) > 1, 'tip_amount', NULL),
           if(count(DISTINCT [copy.tolls_amount]) > 1, 'tolls_amount', NULL),
           if(count(DISTINCT [copy.trip_type]) > 1, 'trip_type', NULL)
       ) AS conflicting_columns,
       bool_and(copy::TEXT != fact::TEXT) AS is_blend
FROM (SELECT * EXCLUDE (file_month) FROM staged_trips) AS copy
JOIN (SELECT * EXCLUDE (vendor_name, payment_type_name) FROM fact_trips) AS fact USING (trip_id)
GROUP BY ALL
HAVING conflicting_columns != ''
