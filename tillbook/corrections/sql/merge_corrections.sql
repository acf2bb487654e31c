SELECT * EXCLUDE (valid_from, valid_to, change_type, version_no)
FROM ($ordered_entries)
WHERE valid_to IS NULL AND change_type <> 'void'
