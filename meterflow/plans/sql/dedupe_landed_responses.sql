SELECT DISTINCT * FROM fetch_responses
