WITH per_key AS (
  SELECT count(*) AS n, count(DISTINCT Value) AS nv,
         bool_or(propertyCode IS NULL OR locationName IS NULL OR recordedDate IS NULL OR EnergyType IS NULL) AS hasNull
  FROM stored_energy GROUP BY propertyCode, locationName, recordedDate, EnergyType
)
SELECT sum(n) AS rows, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS repeatedKeys,
       count(*) FILTER (WHERE nv >= 2) AS conflictingKeys, coalesce(sum(n) FILTER (WHERE hasNull), 0) AS nullKeyRows
FROM per_key
