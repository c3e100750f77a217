WITH pieces AS (
  SELECT trim(unnest(regexp_split_to_array(propertyCode, ',| ja ')), ' ') AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
)
SELECT propertyCode, locationName, propertyName FROM pieces WHERE propertyCode <> ''
