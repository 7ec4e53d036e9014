SELECT change_id, station_id, status,
       if(status = 'ok', lat, NULL) AS latitude, if(status = 'ok', lon, NULL) AS longitude
FROM {parsed_changes}
WHERE change_kind = 'put'
