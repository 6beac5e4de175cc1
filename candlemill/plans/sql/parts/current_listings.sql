-- uses: listed_records
current_currencies AS (
    SELECT unnest(body ->> '$.result[*].currency') AS currency FROM (
        SELECT try_cast(payload AS JSON) AS body FROM raw_currencies
        WHERE json_type(body, '$.result') = 'ARRAY' ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
),
current_listings AS (
    SELECT unnest(terms), NULL::TIMESTAMP AS not_found, false AS is_complete
    FROM (
        SELECT DISTINCT ON (instrument_id) terms FROM listed_records SEMI JOIN current_currencies USING (currency)
        WHERE requested_kind = 'option' ORDER BY fetched_at DESC, response_id DESC, position DESC
    )
)
