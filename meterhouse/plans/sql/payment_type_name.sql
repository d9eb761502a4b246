-- uses: delivered
SELECT payment_type, count(*) AS row_count,
       ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][
           greatest(payment_type, 0)
       ] AS payment_type_name
FROM delivered
GROUP BY payment_type
