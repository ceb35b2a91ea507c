-- The nearest airport within 50 km of every stored position, and how far it is.
SELECT
    p.latitude, p.longitude, airport_id,
    2 * 6371 * asin(sqrt(least(1, abs(
        sin(radians(a.latitude - p.latitude) / 2) ^ 2 + cos(radians(p.latitude))
        * cos(radians(a.latitude)) * sin(radians(a.longitude - p.longitude) / 2) ^ 2
    )))) AS km
FROM (SELECT DISTINCT latitude, longitude FROM flight_states) p, airports a
WHERE km <= 50
QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY km, airport_id) = 1
