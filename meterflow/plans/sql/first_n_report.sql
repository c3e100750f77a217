WITH cleansed AS (
  SELECT unnest(regexp_split_to_array(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
),
chosen AS (
  SELECT propertyCode, locationName, propertyName FROM cleansed
  ORDER BY propertyName ASC NULLS FIRST, propertyCode ASC NULLS FIRST, locationName ASC NULLS FIRST
  LIMIT 5
)
SELECT c.propertyCode, c.locationName, c.propertyName, s.recordedDate, s.EnergyType, s.Value
FROM chosen c LEFT JOIN stored_energy s ON c.propertyCode = s.propertyCode AND c.locationName = s.locationName
