-- uses: roster_names
SELECT platform, handle, count(*) AS roster_rows
FROM roster_names
GROUP BY ALL
