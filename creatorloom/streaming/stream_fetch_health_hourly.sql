-- uses: instagram_response_status
SELECT date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS fetches,
    count(*) FILTER (status = 'OK') AS ok,
    count(*) FILTER (status = 'NOT_BUSINESS') AS not_business,
    count(*) FILTER (status = 'RATE_LIMIT') AS rate_limit,
    count(*) FILTER (status = 'API_ERROR') AS api_error,
    count(*) FILTER (status = 'NETWORK_FAIL') AS network_fail,
    rate_limit + api_error + network_fail > fetches / 2 AS alert
FROM instagram_response_status
GROUP BY hour_start
