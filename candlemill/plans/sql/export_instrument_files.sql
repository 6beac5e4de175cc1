-- uses: listed_records
SELECT DISTINCT ON (instrument_id)
       instrument_id, terms.instrument_name, terms.expiration_timestamp, terms.strike, terms.is_active, expired,
       false AS is_complete, to_json(terms.tick_size_steps)::VARCHAR AS steps_json,
       len(terms.tick_size_steps)::INTEGER AS step_count
FROM listed_records WHERE requested_kind = 'option'
ORDER BY fetched_at DESC, response_id DESC, position DESC
