SELECT propertyCode, locationName, EnergyType, count(*) AS rows, count(DISTINCT recordedDate) AS days,
       min(recordedDate) AS firstDay, max(recordedDate) AS lastDay
FROM stored_energy GROUP BY propertyCode, locationName, EnergyType
