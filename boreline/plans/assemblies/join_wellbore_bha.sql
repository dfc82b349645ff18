SELECT bha_id, hole_size, well_name, well_uid, updated_at FROM wellbore JOIN bha USING (well_uid)
