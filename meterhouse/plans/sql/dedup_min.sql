-- uses: rides
SELECT min(COLUMNS(* EXCLUDE (ride))) FROM rides GROUP BY service, ride
