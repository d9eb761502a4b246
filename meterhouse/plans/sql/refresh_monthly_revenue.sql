-- uses: monthly_revenue_per_location
SELECT *,
       EXISTS (
           FROM staged_trips AS trip
           WHERE trip.file_month = (SELECT max(file_month) FROM delivered)
             AND trip.service_type = report.service_type
             AND date_trunc('month', trip.pickup_datetime) IS NOT DISTINCT FROM report.revenue_month
       ) AS refreshed
FROM monthly_revenue_per_location AS report
