SELECT keyword, place, page_offset,
    format('https://search.example/search?q=site:instagram.example+{}+{}&start={}',
        keyword, place, page_offset) AS url,
    count(DISTINCT seq) AS attempts,
    max(fetched_at AT TIME ZONE 'UTC') FILTER (http_status = 200) AS last_ok_at,
    last_ok_at IS NULL AS pending
FROM (
    FROM (SELECT DISTINCT keyword FROM serp_pages),
        (SELECT DISTINCT place FROM serp_pages),
        (SELECT unnest([0, 10, 20, 30]) AS page_offset)
)
LEFT JOIN serp_pages USING (keyword, place, page_offset)
GROUP BY keyword, place, page_offset
