SELECT propertyCode, locationName, recordedDate, EnergyType, Value FROM stored_energy
