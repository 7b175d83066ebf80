-- uses: shipments, zip_centroids
WITH measured AS (
    SELECT shipments.*,
           sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
               AS haversine,
           2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS km
    FROM shipments
    LEFT JOIN zip_centroids a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_centroids b ON b.zip_code_prefix = customer_zip_code_prefix
)
SELECT (floor(km / 250) * 250)::BIGINT AS band_km, count(*) AS shipments, avg(km) AS avg_km,
       sum(freight)::DOUBLE / count(freight) AS avg_freight,
       sum(actual_us) / 1e6 / (86400 * count(actual_us)) AS avg_delivery_days,
       sum(review_score) / count(review_score) AS avg_review_score
FROM measured
GROUP BY band_km
