SELECT well_info_id, spud, spud - INTERVAL 24 HOUR AS cutoff FROM well_info
