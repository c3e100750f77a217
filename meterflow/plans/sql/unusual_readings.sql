WITH daily AS (
  SELECT propertyCode, locationName, EnergyType, recordedDate, max(Value) AS Value
  FROM stored_energy WHERE recordedDate IS NOT NULL AND Value IS NOT NULL
  GROUP BY ALL
),
quartiles AS (
  SELECT propertyCode, locationName, EnergyType, isodow(recordedDate) AS weekday,
         quantile_disc(Value, 0.25) AS q1, quantile_disc(Value, 0.75) AS q3
  FROM daily GROUP BY ALL
)
SELECT d.propertyCode, d.locationName, d.EnergyType, d.recordedDate, d.Value
FROM daily d JOIN quartiles q
  ON d.propertyCode IS NOT DISTINCT FROM q.propertyCode AND d.locationName IS NOT DISTINCT FROM q.locationName
 AND d.EnergyType IS NOT DISTINCT FROM q.EnergyType AND isodow(d.recordedDate) = q.weekday
WHERE d.Value < q1 - 1.5 * (q3 - q1) OR d.Value > q3 + 1.5 * (q3 - q1)
