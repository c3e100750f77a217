WITH cleansed AS (
  SELECT unnest(regexp_split_to_array(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
)
SELECT propertyCode, count(*) AS counts FROM cleansed GROUP BY propertyCode
