-- The rows of the files that load by position, with their five-column hash and pickup date.
-- uses: external_csv_table
SELECT service,
       md5(concat(vendorid, pickup_datetime::TEXT || '+00', dropoff_datetime::TEXT || '+00',
                  pulocationid, dolocationid)) AS unique_row_id,
       * EXCLUDE (service),
       pickup_datetime::DATE AS pickup_date
FROM external_csv_table
