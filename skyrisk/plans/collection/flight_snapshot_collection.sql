-- uses: polled_flights
SELECT * FROM polled_flights
WHERE latitude BETWEEN 24.396308 AND 49.384358 AND longitude BETWEEN -125 AND -66.93457
