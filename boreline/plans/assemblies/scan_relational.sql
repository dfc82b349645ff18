SELECT bha_id, well_uid, hole_size FROM bha
