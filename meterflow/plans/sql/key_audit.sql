WITH cleansed AS (
  SELECT unnest(regexp_split_to_array(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register
  WHERE propertyCode IS NOT NULL AND propertyCode <> ''
)
SELECT (SELECT count(*) FROM cleansed) AS cleansedRows,
       (SELECT count(*) FROM (SELECT propertyCode FROM cleansed GROUP BY propertyCode HAVING count(*) > 1)) AS duplicatedCodes,
       (SELECT count(*) FROM (SELECT 1 FROM cleansed GROUP BY propertyCode, locationName, propertyName HAVING count(*) > 1)) AS duplicatedRows
