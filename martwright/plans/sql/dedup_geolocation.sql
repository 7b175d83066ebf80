SELECT DISTINCT * FROM geolocation_stg
