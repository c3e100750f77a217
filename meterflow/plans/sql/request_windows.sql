SELECT runId, CAST("asOf" - CAST(lookbackDays AS INTEGER) AS DATE) AS startDate, "asOf" AS endDate
FROM load_runs
