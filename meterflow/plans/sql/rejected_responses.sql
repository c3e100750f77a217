SELECT DISTINCT responseId, runId, propertyCode, reportingGroup, status,
       CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'http_status'
            ELSE 'not_json_array' END AS reason
FROM fetch_responses
WHERE status IS NULL OR status <> 200 OR body IS NULL
   OR (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'ARRAY'
