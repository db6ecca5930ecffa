"""DuckDB SQL queries that compute the expected results of the sitemap jobs and reports."""

from newsloom.plans.common_sql import INDEXABLE, NOW

_LAST_COMMIT = (
    "(FROM sitemap_log WHERE committed ORDER BY ran_at DESC, id DESC LIMIT 1)"
)

SYNCED_URLS = f"""
WITH live AS (
    SELECT news_id, 'https://portal.example/noticias/' || category || '/' || slug AS url, published_at,
           published_at + INTERVAL 720 HOUR AS expires_at, published_at AS lastmod
    FROM published_news WHERE publication_status = 'published' AND slug IS NOT NULL AND category IS NOT NULL),
merged AS (
    (SELECT *, 'published' AS status, true AS is_indexable, 'inserted' AS action
     FROM live ANTI JOIN sitemap_urls USING (news_id) WHERE url NOT IN (SELECT url FROM sitemap_urls)
     QUALIFY news_id = min(news_id) OVER (PARTITION BY url))
    UNION ALL BY NAME
    SELECT live.* EXCLUDE (url), u.url, status, is_indexable, sitemap_included_at, 'updated' AS action
    FROM live JOIN sitemap_urls u USING (news_id)
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM sitemap_urls ANTI JOIN live USING (news_id))
SELECT news_id, url, status, is_indexable, published_at, expires_at, lastmod,
       if({INDEXABLE}, {NOW}, sitemap_included_at) AS sitemap_included_at, action
FROM merged
"""

RECONCILED_URLS = f"""
WITH judged AS (
    SELECT u.*, CASE WHEN status != 'published' THEN NULL WHEN expires_at <= {NOW} THEN 'overdue'
                     WHEN publication_status = 'expired' THEN 'article_expired' END AS reason,
           reason IS NULL AND {INDEXABLE} AS in_sitemap
    FROM sitemap_urls u LEFT JOIN published_news USING (news_id))
SELECT news_id, url, if(reason IS NULL, status, 'expired') AS status,
       is_indexable AND reason IS NULL AS is_indexable, reason, in_sitemap,
       if(in_sitemap AND count(reason) OVER () > 0, {NOW}, sitemap_included_at) AS sitemap_included_at
FROM judged
"""

SUBMISSION_STATE = f"""
SELECT *, last_xml_hash IS NOT NULL AND last_xml_hash IS DISTINCT FROM submitted_xml_hash AS needs_submit
FROM (SELECT (SELECT url_count FROM {_LAST_COMMIT}) AS last_url_count,
             (SELECT xml_hash FROM {_LAST_COMMIT}) AS last_xml_hash,
             (SELECT robots_hash FROM {_LAST_COMMIT}) AS last_robots_hash,
             (SELECT xml_hash FROM sitemap_log WHERE run_type = 'gsc_submit' AND gsc_submitted_at IS NOT NULL
              ORDER BY ran_at DESC, id DESC LIMIT 1) AS submitted_xml_hash)
"""

SUBMITTED_URLS = f"""
SELECT news_id, last_xml_hash AS xml_hash, needs_submit,
       if(needs_submit AND {INDEXABLE}, {NOW}, search_console_submitted_at) AS search_console_submitted_at,
       if(needs_submit AND {INDEXABLE}, {NOW}, updated_at) AS updated_at
FROM sitemap_urls, ({SUBMISSION_STATE})
"""

INDEXABLE_URLS = (
    f"SELECT news_id, url, lastmod, expires_at FROM sitemap_urls WHERE {INDEXABLE}"
)

SITEMAP_ENTRIES = f"""
SELECT url.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
          .replace('"', '&quot;').replace('''', '&apos;') AS loc,
       strftime(timezone('UTC', lastmod), '%Y-%m-%dT%H:%M:%SZ') AS lastmod
FROM sitemap_urls WHERE {INDEXABLE}
"""

DAILY_FILE_COUNTS = f"""
SELECT category, timezone('UTC', published_at)::DATE AS published_on,
       count(*) FILTER (was) AS old_count, count(*) FILTER (listed) AS new_count,
       count(*) FILTER (listed AND NOT was) AS added, count(*) FILTER (was AND NOT listed) AS removed,
       CASE WHEN old_count = 0 THEN 'created' WHEN new_count = 0 THEN 'deleted'
            WHEN added + removed = 0 THEN 'unchanged' ELSE 'changed' END AS file_state
FROM (SELECT *, status = 'published' AND sitemap_included_at IS NOT NULL AS was, {INDEXABLE} AS listed
      FROM sitemap_urls)
WHERE was OR listed GROUP BY 1, 2
"""

DASHBOARD = f"""
SELECT (SELECT max(ran_at) FROM sitemap_log WHERE run_type IN ('sync_on_publish', 'reconcile_expired'))
           AS last_generated_at,
       last_url_count, last_xml_hash, last_robots_hash,
       (SELECT max(gsc_submitted_at) FROM sitemap_log) AS last_submitted_at,
       indexable, live, live - indexable AS divergence
FROM ({SUBMISSION_STATE}), (SELECT count(*) AS indexable FROM sitemap_urls WHERE {INDEXABLE}),
     (SELECT count(*) AS live FROM published_news WHERE publication_status = 'published')
"""

DIVERGENT_ARTICLES = f"""
SELECT news_id, 1 AS delta,
       CASE WHEN url IS NULL THEN 'no_address' WHEN status != 'published' THEN 'address_closed'
            WHEN NOT is_indexable THEN 'hidden' ELSE 'overdue' END AS cause, url
FROM published_news LEFT JOIN sitemap_urls USING (news_id)
WHERE publication_status = 'published' AND {INDEXABLE} IS NOT TRUE
UNION ALL
SELECT news_id, -1, if(publication_status IS NULL, 'no_article', 'article_expired'), url
FROM sitemap_urls LEFT JOIN published_news USING (news_id)
WHERE {INDEXABLE} AND publication_status IS DISTINCT FROM 'published'
"""

AUDITED_RUNS = """
WITH runs AS (
    SELECT *, last_value(if(committed, id, NULL) IGNORE NULLS) OVER earlier AS previous_id FROM sitemap_log
    WINDOW earlier AS (ORDER BY ran_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT r.id, previous_id,
       if(r.xml_hash IS NULL, NULL, r.xml_hash IS DISTINCT FROM p.xml_hash) AS xml_changed,
       if(r.robots_hash IS NULL, NULL, r.robots_hash IS DISTINCT FROM p.robots_hash) AS robots_changed,
       CASE WHEN xml_changed IS NULL THEN 'no_hash'
            WHEN xml_changed OR robots_changed THEN if(r.committed, 'committed', 'missed_commit')
            WHEN r.committed THEN 'needless_commit' ELSE 'unchanged' END AS verdict
FROM runs r LEFT JOIN sitemap_log p ON p.id = previous_id
WHERE r.run_type IN ('sync_on_publish', 'reconcile_expired')
"""
