SELECT DISTINCT sightings.*, rule_id
FROM sightings
JOIN rule_failures AS failure
    ON failure.run_id = sightings.run_id AND application_key = sightings.application_id
