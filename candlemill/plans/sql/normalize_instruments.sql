-- uses: listed_records
SELECT unnest(terms),
       list_sort([name FOR name IN json_keys(item) IF NOT list_contains(expected, name)]) AS extra_fields,
       fetched_at, responses
FROM (
    SELECT DISTINCT ON (instrument_id) *, (SELECT list(field) FROM exchange_fields) AS expected,
           count(DISTINCT response_id) OVER (PARTITION BY instrument_id) AS responses
    FROM listed_records ORDER BY fetched_at DESC, response_id DESC, position DESC
)
