-- One current row per url: its newest fetch that has html; urls never fetched successfully are absent.
WITH ok AS (
  SELECT url, page_id, fetched_at, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k
  FROM source_pages WHERE html IS NOT NULL
)
SELECT url, page_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, html FROM ok WHERE k = 1
