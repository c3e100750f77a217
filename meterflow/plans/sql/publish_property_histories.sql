WITH cleansed AS (
  SELECT unnest(string_split_regex(propertyCode, ',| ja ')) AS propertyCode, locationName, propertyName
  FROM property_register WHERE propertyCode <> ''
),
names AS (
  SELECT propertyCode, locationName,
         coalesce(list_sort(list(DISTINCT propertyName) FILTER (propertyName IS NOT NULL)), []) AS propertyNames
  FROM cleansed GROUP BY ALL
),
histories AS (
  SELECT propertyCode, locationName,
         list(struct_pack(recordedDate := recordedDate, EnergyType := EnergyType, Value := Value)
              ORDER BY recordedDate NULLS FIRST, EnergyType NULLS FIRST, Value NULLS FIRST) AS readings
  FROM (SELECT DISTINCT * FROM stored_energy) GROUP BY ALL
)
SELECT n.propertyCode, n.locationName, n.propertyNames, coalesce(h.readings, []) AS readings
FROM names n LEFT JOIN histories h ON n.propertyCode = h.propertyCode AND n.locationName = h.locationName
