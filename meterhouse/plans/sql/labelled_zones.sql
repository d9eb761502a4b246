-- Each zone's id and label.
SELECT locationid, concat(borough, ' / ', zone) AS label FROM taxi_zone_lookup
