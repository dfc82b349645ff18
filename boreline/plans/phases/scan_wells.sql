SELECT well_info_id, api, well_name, spud, rig_release FROM well_info
