SELECT record_id, batch_id, fetched_at, station_id, date, datatype, value
FROM observations
WHERE datatype IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
    AND date BETWEEN DATE '1990-01-01' AND DATE '1999-12-31'
    AND station_id IN (
        SELECT station_id FROM stations WHERE station_id = 'QXW00000001' OR location = 'FIPS:27'
    )
