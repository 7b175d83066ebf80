-- Going through text gives the double nearest to each decimal.
SELECT zip_code_prefix, count(*) AS points,
       median(y::VARCHAR::DOUBLE) AS lat, median(x::VARCHAR::DOUBLE) AS lng
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix,
           geolocation_lat AS y, geolocation_lng AS x
    FROM geolocation_stg
)
WHERE zip_code_prefix IS NOT NULL AND y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180
GROUP BY ALL
