-- uses: log_entries
SELECT * EXCLUDE (usage), list_sort(map_keys(usage)) AS stages FROM log_entries
