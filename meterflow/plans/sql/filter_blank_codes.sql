SELECT locationName, propertyCode, propertyName
FROM property_register
WHERE propertyCode IS NOT NULL AND propertyCode <> ''
