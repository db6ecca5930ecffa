"""DuckDB SQL queries that compute the expected results of the source registry plans."""

ACTIVE_FEEDS = "SELECT source_name, rss_url FROM source_registry WHERE rss_active"

SEEDED_REGISTRY = """
WITH seeds AS (
    SELECT source_name, rss_url, coalesce(http_status = 200, false) AS rss_active FROM feed_payloads
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT source_name, coalesce(s.rss_url, r.rss_url) AS rss_url,
       coalesce(s.rss_active, r.rss_active) AS rss_active, tier,
       CASE WHEN r.rss_url IS NULL THEN 'inserted' WHEN s.rss_url IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM source_registry r FULL JOIN seeds s USING (source_name)
"""
