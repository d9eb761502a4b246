-- Each product of each usable response, with its place in the array.
-- uses: checked_responses
SELECT *
FROM (
    SELECT response_id, fetched_at,
           generate_subscripts(items, 1)::INT AS position, unnest(items) AS product
    FROM (SELECT *, document -> '$.products[*]' AS items FROM checked_responses
        WHERE problem IS NULL)
)
WHERE json_type(product) = 'OBJECT'
