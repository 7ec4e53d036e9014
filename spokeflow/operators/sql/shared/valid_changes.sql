-- The changes that take effect. A delete has no point.
SELECT change_id, station_id, changed_at, station_name,
       if(change_kind = 'put', lat, NULL) AS latitude, if(change_kind = 'put', lon, NULL) AS longitude
FROM {parsed_changes}
WHERE station_id IS NOT NULL AND (change_kind = 'delete' OR (change_kind = 'put' AND status = 'ok'))
