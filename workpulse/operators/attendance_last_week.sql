SELECT day, status, count(*) AS events
FROM clean_checkins
WHERE ts BETWEEN TIMESTAMP '2024-03-15 18:00:00' - INTERVAL 168 HOUR AND TIMESTAMP '2024-03-15 18:00:00'
GROUP BY day, status
