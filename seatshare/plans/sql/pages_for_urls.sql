-- The latest successful fetch of every distinct url, with its number of fetches.
WITH n AS (SELECT url, COUNT(*) AS n_fetches FROM source_pages GROUP BY 1),
ok AS (
  SELECT url, page_id, fetched_at, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k
  FROM source_pages WHERE html IS NOT NULL
)
SELECT n.url, ok.page_id, CAST(ok.fetched_at AS TIMESTAMP) AS fetched_at, ok.html, CAST(n.n_fetches AS BIGINT) AS n_fetches
FROM n LEFT JOIN ok ON ok.url = n.url AND ok.k = 1
