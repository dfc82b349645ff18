-- uses: parsed_changes
SELECT uid, change_id, change_type
FROM parsed_changes
WHERE uid IS NOT NULL AND (change_type = 'delete' OR change_type = 'upsert' AND is_valid)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY changed_at DESC, change_id DESC) = 1
