"""DuckDB SQL queries that compute the expected results of the retention jobs."""

from newsloom.plans.common_sql import NOW

ARCHIVE_AFTER_EXPIRY = f"""
WITH due AS (
    SELECT news_id, headline, summary, slug, file_path, source_url, source_name, category, published_at,
           {NOW} AS expired_at, true AS archived_now
    FROM published_news WHERE publication_status = 'published' AND published_at + INTERVAL 720 HOUR <= {NOW}),
archive AS (FROM due UNION ALL SELECT *, false FROM expired_news ANTI JOIN due USING (news_id))
SELECT archive.*, if(archived_now, 'expired', p.publication_status) AS publication_status,
       if(archived_now AND u.is_indexable, false, u.is_indexable) AS is_indexable, u.status AS address_status
FROM archive LEFT JOIN published_news p USING (news_id) LEFT JOIN sitemap_urls u USING (news_id)
"""

CLEARED_VECTORS = f"""
SELECT news_id, published_at < {NOW} - INTERVAL 120 HOUR AND embedding IS NOT NULL AS cleared,
       if(cleared, NULL, len(embedding))::INT AS embedding_size,
       if(cleared, {NOW}, p.updated_at) AS updated_at
FROM published_news p
"""
