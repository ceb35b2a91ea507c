-- uses: flown_trips
WITH RECURSIVE hubs AS (
    SELECT
        airport_id,
        (SELECT count(*) FROM flown_trips WHERE origin_id = airport_id) AS departures,
        (SELECT count(*) FROM flown_trips WHERE destination_id = airport_id) AS arrivals,
        count(*) OVER () AS n
    FROM airports
),
shares AS (
    SELECT
        a.airport_id AS giver, b.airport_id AS taker, a.n,
        if(a.departures = 0, 1 / a.n, count(origin_id) / a.departures) AS share
    FROM hubs a
    CROSS JOIN hubs b
    LEFT JOIN flown_trips ON origin_id = a.airport_id AND destination_id = b.airport_id
    GROUP BY giver, taker, a.n, a.departures
),
scores(iteration, airport_id, score) AS (
    SELECT 0, airport_id, 1 / n FROM hubs
    UNION ALL
    SELECT iteration + 1, taker, 0.15 / n + 0.85 * sum(score * share)
    FROM scores
    JOIN shares ON giver = airport_id
    WHERE iteration < 20
    GROUP BY iteration, taker, n
)
SELECT airport_id, departures, arrivals, score
FROM hubs
JOIN scores USING (airport_id)
WHERE iteration = 20
