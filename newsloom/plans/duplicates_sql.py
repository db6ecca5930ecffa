"""DuckDB SQL queries that compute the expected results of the duplicate detection reports."""

from newsloom.plans.common_sql import (
    ARTICLES_CTE,
    BATCH_CTE,
    SIMILARITY_MEASURES,
    NOW,
    MATCH_STRENGTH_ORDER,
    ZONE,
    json_boolean,
    latest_reply,
    trigrams,
)

EMBEDDING_INPUTS = r"""
SELECT news_id, trim(regexp_replace(concat(headline_original, ' ', left(summary_original, 700)),
                                    '[\t-\r\p{Z}\x{FEFF}]+', ' ', 'g')) AS input_text
FROM raw_news WHERE status = 'approved'
"""

SIMILAR_PAIRS = f"""
WITH {BATCH_CTE}
FROM (SELECT a.news_id AS id_a, b.news_id AS id_b, {SIMILARITY_MEASURES}
      FROM batch a JOIN batch b ON a.news_id < b.news_id)
WHERE sim >= 0.80 OR trgm >= 0.55
"""

STORIES = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({SIMILAR_PAIRS}),
links AS (SELECT id_a, id_b FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
reach(news_id, other) AS (
    SELECT news_id, news_id FROM raw_news WHERE status = 'approved'
    UNION SELECT news_id, id_b FROM reach JOIN links ON other = id_a)
SELECT news_id, story_id, count(*) OVER story AS story_size,
       count(DISTINCT source_name) OVER story AS source_count,
       first_value(news_id) OVER (story ORDER BY relevance_score DESC, created_at, news_id) AS lead_id,
       min(created_at) OVER story AS first_seen_at
FROM (SELECT news_id, min(other) AS story_id FROM reach GROUP BY news_id) JOIN raw_news USING (news_id)
WINDOW story AS (PARTITION BY story_id)
"""

RECENT_MATCHES = f"""
WITH {BATCH_CTE}, {ARTICLES_CTE}
SELECT news_id, dup_news_id, sim, trgm, {ZONE} AS zone, cand_headline, cand_summary
FROM (SELECT a.news_id, b.news_id AS dup_news_id, {SIMILARITY_MEASURES},
             b.headline AS cand_headline, b.summary AS cand_summary
      FROM batch a, articles b WHERE visible AND published_at >= {NOW} - INTERVAL 120 HOUR)
WHERE sim >= 0.62 OR trgm >= 0.55
QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY {MATCH_STRENGTH_ORDER}) = 1
"""

SLOT_MATCHES = f"""
WITH {BATCH_CTE}, {ARTICLES_CTE},
best AS (
    FROM (SELECT a.news_id, b.news_id AS dup_news_id, {SIMILARITY_MEASURES}
          FROM batch a JOIN articles b ON visible AND published_at BETWEEN slot - INTERVAL 120 HOUR AND slot)
    WHERE sim >= 0.62 OR trgm >= 0.55
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY {MATCH_STRENGTH_ORDER}) = 1)
SELECT news_id, slot, {ZONE} AS zone, dup_news_id, sim, trgm FROM batch LEFT JOIN best USING (news_id)
"""

RESOLVED_DUPLICATES = f"""
SELECT news_id, coalesce(m.zone, 'none') AS zone, dup_news_id,
       if(m.zone = 'gray', {json_boolean("mesmo_evento")}, NULL) AS same_event,
       CASE m.zone WHEN 'high' THEN true WHEN 'gray' THEN coalesce(same_event, true) ELSE false END AS is_dup
FROM raw_news LEFT JOIN ({RECENT_MATCHES}) m USING (news_id) LEFT JOIN {latest_reply("dedup")} USING (news_id)
WHERE status = 'approved'
"""

ADJUDICATION_REQUESTS = f"""
SELECT news_id, dup_news_id, concat_ws(chr(10),
    'NOTÍCIA A (candidata a publicar):', concat('TÍTULO: ', headline_original),
    concat('RESUMO: ', left(summary_original, 600)), '',
    'NOTÍCIA B (já publicada, mais similar):', concat('TÍTULO: ', cand_headline),
    concat('RESUMO: ', left(cand_summary, 600))) AS request
FROM ({RECENT_MATCHES}) JOIN raw_news USING (news_id) WHERE zone = 'gray'
"""

HEADLINE_MATCHES = f"""
WITH pool AS (SELECT news_id, status, {trigrams("headline_original")} AS grams FROM raw_news),
site AS (SELECT news_id, {trigrams("headline")} AS grams FROM published_news)
SELECT a.news_id, b.news_id AS published_id, status, count(*) / (a.size + b.size - count(*)) AS trgm
FROM (SELECT news_id, status, len(grams) AS size, unnest(grams) AS gram FROM pool) a
JOIN (SELECT news_id, len(grams) AS size, unnest(grams) AS gram FROM site) b USING (gram)
WHERE a.news_id != b.news_id
GROUP BY a.news_id, b.news_id, status, a.size, b.size HAVING trgm >= 0.55
"""

PUBLISHED_DUPLICATES = f"""
WITH {ARTICLES_CTE}
SELECT *, {ZONE} AS zone
FROM (SELECT a.news_id AS earlier_id, b.news_id AS later_id, {SIMILARITY_MEASURES}
      FROM articles a JOIN articles b
      ON b.published_at BETWEEN a.published_at AND a.published_at + INTERVAL 120 HOUR
      AND (a.published_at, a.news_id) < (b.published_at, b.news_id))
WHERE sim >= 0.62 OR trgm >= 0.55
"""
