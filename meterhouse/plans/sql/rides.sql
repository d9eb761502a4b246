-- The raw rows, each with the five values that identify its ride packed into one.
-- uses: delivered
SELECT *, struct_pack(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)
    AS ride
FROM delivered
