SELECT this.*, later.rule_id IS NULL AS fixed
FROM failing_sightings AS this
LEFT JOIN failing_sightings AS later
    ON later.application_id = this.application_id
    AND later.rule_id = this.rule_id
    AND later.step = this.step + 1
WHERE this.next_seen_at IS NOT NULL
