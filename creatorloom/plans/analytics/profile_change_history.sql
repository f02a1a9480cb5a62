-- uses: instagram_profile_rows
WITH numbered AS (
    SELECT *,
        row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY user_id) AS fetches,
        lag([username, name, bio]) OVER in_order IS DISTINCT FROM [username, name, bio] AS is_change
    FROM instagram_profile_rows
    WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY fetched_at, seq)
)
SELECT user_id, (row_number() OVER changes)::INT AS version_no, username, name, bio,
    fetched_at AS valid_from,
    lead(fetched_at) OVER changes AS valid_to,
    coalesce(lead(place) OVER changes, fetches + 1) - place AS observations
FROM numbered
WHERE is_change
WINDOW changes AS (PARTITION BY user_id ORDER BY place)
