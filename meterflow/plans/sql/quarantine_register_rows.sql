SELECT locationName, propertyCode, propertyName,
       CASE WHEN propertyCode IS NULL THEN 'null_code' ELSE 'empty_code' END AS reason
FROM property_register
WHERE propertyCode IS NULL OR propertyCode = ''
