-- uses: staged_trips, dim_vendors
SELECT trip_id,
       vendor_name,
       ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][
           greatest(payment_type, 0)
       ] AS payment_type_name,
       trips.* EXCLUDE (trip_id)
FROM (
    SELECT trip_id, min(COLUMNS(* EXCLUDE (trip_id, file_month))) FROM staged_trips GROUP BY trip_id
) AS trips
JOIN dim_vendors USING (vendor_id)
