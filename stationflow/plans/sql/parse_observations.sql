SELECT record_id, batch_id, fetched_at, station_id, date, datatype, value FROM observations
