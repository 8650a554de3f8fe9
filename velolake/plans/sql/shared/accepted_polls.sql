-- uses: judged_polls
SELECT * FROM judged_polls WHERE reject_reason IS NULL
