SELECT propertyCode, locationName, recordedDate, EnergyType,
       list_sort(list_distinct(list(Value))) AS valuesSeen, count(*) AS rows
FROM stored_energy
GROUP BY propertyCode, locationName, recordedDate, EnergyType
HAVING count(DISTINCT Value) >= 2
