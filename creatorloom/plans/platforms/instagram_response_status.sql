-- uses: instagram_replies
SELECT seq, handle, fetched_at, status, error_code
FROM instagram_replies
