WITH cleansed AS (
  SELECT unnest(regexp_split_to_array(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
)
SELECT propertyCode, locationName, recordedDate, EnergyType, Value FROM stored_energy s
WHERE EXISTS (SELECT 1 FROM cleansed c WHERE c.propertyCode = s.propertyCode AND c.locationName = s.locationName)
