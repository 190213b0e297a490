SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
    window_start + INTERVAL 10 SECOND AS window_end, animal,
    avg(numbers) AS avg_numbers, max(numbers) AS max_numbers, min(numbers) AS min_numbers,
    sum(numbers)::BIGINT AS sum_numbers, count(numbers) AS count_numbers
FROM sightings WHERE event_time IS NOT NULL GROUP BY window_start, animal
