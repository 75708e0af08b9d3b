SELECT *
FROM reply_members
QUALIFY row_number() OVER (
    PARTITION BY run_id, task, subject ORDER BY replied_at DESC, reply_id DESC
) = 1
