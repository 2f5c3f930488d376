SELECT station_id, observation_id, date_id, date, location_id, datatype, value, is_extreme
FROM facts
