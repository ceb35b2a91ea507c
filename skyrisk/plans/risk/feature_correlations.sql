-- uses: enriched_records
WITH features AS (
    SELECT [
        'latitude', 'longitude', 'baro_altitude', 'velocity', 'vertical_rate', 'true_track',
        'temperature', 'humidity', 'pressure', 'wind_speed', 'wind_gusts', 'clouds',
        'precipitation', 'delay_probability'
    ] AS names
),
named AS (SELECT unnest(names) AS name, generate_subscripts(names, 1) AS i FROM features),
readings AS (
    SELECT [
        latitude, longitude, baro_altitude, velocity, vertical_rate, true_track,
        temperature, humidity, pressure, wind_speed, wind_gusts, clouds,
        precipitation, delay_probability
    ] AS v
    FROM enriched_records
)
SELECT
    a.name AS feature_a, b.name AS feature_b, count(v) AS pairs,
    CASE WHEN min(v[a.i]) < max(v[a.i]) AND min(v[b.i]) < max(v[b.i]) THEN corr(v[a.i], v[b.i]) END
        AS correlation
FROM named a
JOIN named b ON a.name < b.name
LEFT JOIN readings ON v[a.i] + v[b.i] IS NOT NULL
GROUP BY a.name, b.name
