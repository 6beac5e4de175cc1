SELECT * EXCLUDE (not_found, is_complete), not_found, is_complete
FROM instruments WHERE is_active AND NOT is_complete
