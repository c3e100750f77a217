WITH outcomes AS (
  SELECT DISTINCT responseId, runId, reportingGroup,
         CASE WHEN status IS NULL THEN 'no_answer'
              WHEN status <> 200 THEN 'http_status'
              WHEN body IS NULL OR (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'ARRAY' THEN 'not_json_array'
              WHEN json_array_length(body) = 0 THEN 'empty'
              ELSE 'data' END AS outcome
  FROM fetch_responses
)
SELECT runId, reportingGroup, outcome, count(DISTINCT responseId) AS responses
FROM outcomes GROUP BY runId, reportingGroup, outcome
