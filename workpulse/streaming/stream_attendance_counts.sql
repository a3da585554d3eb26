SELECT day, status, count(*) AS events FROM clean_checkins GROUP BY day, status
