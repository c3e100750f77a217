WITH cleansed AS (
  SELECT unnest(regexp_split_to_array(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
),
checks AS (
  SELECT propertyCode, locationName, propertyName, 'propertyCode' AS columnName, length(propertyCode) AS length FROM cleansed
  UNION ALL
  SELECT propertyCode, locationName, propertyName, 'locationName', length(locationName) FROM cleansed
  UNION ALL
  SELECT propertyCode, locationName, propertyName, 'propertyName', length(propertyName) FROM cleansed
)
SELECT propertyCode, locationName, propertyName, columnName, CAST(length AS INTEGER) AS length
FROM checks WHERE length > 100
