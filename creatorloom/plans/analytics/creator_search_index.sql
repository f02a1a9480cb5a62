WITH texts AS (
    SELECT user_id, bio AS words FROM ig_stored_users
    UNION ALL
    SELECT user_id, post_caption FROM ig_stored_posts SEMI JOIN ig_stored_users USING (user_id)
), postings AS (
    SELECT lower(run) AS term, user_id, count(*) AS uses
    FROM (SELECT user_id, unnest(regexp_extract_all(words, '[\pL\pN_]+')) AS run FROM texts)
    GROUP BY ALL
), measured AS (
    SELECT *,
        count(*) OVER (PARTITION BY term) AS term_users,
        (SELECT count(*) FROM ig_stored_users) AS users,
        sum(uses) OVER (PARTITION BY user_id) / sum(uses) OVER () AS share_of_uses
    FROM postings
)
SELECT term, user_id, uses, term_users,
    ln(1 + (users - term_users + 0.5) / (term_users + 0.5))
        * 2.2 * uses / (uses + 1.2 * (0.25 + 0.75 * share_of_uses * users)) AS weight
FROM measured
