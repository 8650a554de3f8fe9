-- uses: judged_polls
SELECT snapshot_id, domain, fetched_at, reject_reason FROM judged_polls WHERE reject_reason IS NOT NULL
