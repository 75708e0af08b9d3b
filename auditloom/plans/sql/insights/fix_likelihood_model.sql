SELECT batch_id, application_id, rule_id, fixed
FROM followed_failures
WHERE next_seen_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
