SELECT propertyCode, locationName, recordedDate, EnergyType, Value, count(*) AS copies
FROM stored_energy
GROUP BY propertyCode, locationName, recordedDate, EnergyType, Value
HAVING count(*) > 1
