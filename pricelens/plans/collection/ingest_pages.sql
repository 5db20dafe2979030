-- uses: all_fetches
SELECT kind, page_key, n_fetches, n_failed, kept.fetch_id, kept.fetched_at,
       octet_length(kept.body) AS n_bytes,
       CASE WHEN kept IS NOT NULL THEN try(decode(kept.body)) IS NOT NULL END AS valid_utf8
FROM (
    SELECT kind, page_key, count(DISTINCT fetch_id) AS n_fetches,
           count(DISTINCT fetch_id) FILTER (body IS NULL) AS n_failed,
           max({'fetched_at': fetched_at, 'fetch_id': fetch_id, 'body': body}) FILTER (body IS NOT NULL) AS kept
    FROM all_fetches
    GROUP BY ALL
)
