-- uses: listed_records
WITH fields AS (
    SELECT currency, unnest(json_keys(item)) AS field FROM listing_objects
    UNION
    SELECT currency, unnest((SELECT list(field) FROM exchange_fields)) FROM listing_objects
)
SELECT currency, field, field IN (FROM exchange_fields) AS expected,
       count(*) FILTER (kind <> 'NULL') AS with_value, count(*) FILTER (kind = 'NULL') AS with_null,
       count(*) FILTER (kind IS NULL) AS absent, min(fetched_at) FILTER (kind IS NOT NULL) AS first_seen
FROM (SELECT *, json_type(item, '/' || field) AS kind FROM listing_objects JOIN fields USING (currency))
GROUP BY currency, field
