WITH cleansed AS (
  SELECT unnest(regexp_split_to_array(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
),
matched AS (
  SELECT c.propertyCode, c.locationName, c.propertyName, s.recordedDate, s.EnergyType, s.Value
  FROM cleansed c JOIN stored_energy s
    ON c.propertyCode = s.propertyCode AND c.locationName = s.locationName
)
SELECT * FROM matched
UNION ALL
SELECT c.propertyCode, c.locationName, c.propertyName, NULL::DATE, NULL::VARCHAR, NULL::DOUBLE
FROM cleansed c
WHERE NOT EXISTS (SELECT 1 FROM stored_energy s WHERE s.propertyCode = c.propertyCode AND s.locationName = c.locationName)
