WITH cleansed AS (
  SELECT unnest(regexp_split_to_array(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
)
SELECT propertyCode, locationName, propertyName FROM cleansed
ORDER BY propertyName ASC NULLS FIRST, propertyCode ASC NULLS FIRST, locationName ASC NULLS FIRST
LIMIT 5
