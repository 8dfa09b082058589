SELECT meet_date, list(extras ORDER BY extras) AS extras
FROM meeting_extras
WHERE extras IS NOT NULL
GROUP BY ALL
