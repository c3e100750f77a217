WITH responses AS (SELECT DISTINCT ON (responseId) responseId, fetchedAt, status FROM fetch_responses)
SELECT CAST(date_trunc('hour', CAST(fetchedAt AT TIME ZONE 'UTC' AS TIMESTAMP)) AS TIMESTAMP) AS windowStart, status,
       count(DISTINCT responseId) AS responses
FROM responses GROUP BY 1, 2
