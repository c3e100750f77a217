WITH cleansed AS (
  SELECT unnest(regexp_split_to_array(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
)
SELECT propertyCode, locationName, propertyName FROM cleansed c
WHERE NOT EXISTS (SELECT 1 FROM stored_energy s WHERE s.propertyCode = c.propertyCode AND s.locationName = c.locationName)
