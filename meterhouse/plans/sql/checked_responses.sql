-- Each response of the product feed, with the reason why it is unusable if it is.
SELECT *,
       CASE WHEN http_status != 200 THEN 'bad_status'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document, '$.products') IS DISTINCT FROM 'ARRAY' THEN 'no_products'
       END AS problem
FROM (SELECT *, try_cast(body AS JSON) AS document FROM product_responses)
