WITH cleansed AS (
  SELECT unnest(regexp_split_to_array(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
),
codes AS (SELECT DISTINCT propertyCode FROM cleansed),
run_groups AS (
  SELECT runId, unnest(groups) AS reportingGroup,
         CAST("asOf" - CAST(lookbackDays AS INTEGER) AS DATE) AS startDate, "asOf" AS endDate
  FROM load_runs
)
SELECT r.runId, c.propertyCode, r.reportingGroup, r.startDate, r.endDate
FROM codes c, run_groups r
