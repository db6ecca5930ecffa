"""DuckDB reference queries for the expected output of each stream after it has processed all input."""

from newsloom.plans.common_sql import VECTOR
from newsloom.plans.ranking_sql import SLOT_CANDIDATES, SLOT_PICKS
from newsloom.plans.triage_sql import DECIDED_QUEUE, FIRST_PASS_VERDICTS
from newsloom.plans.writes_sql import ACCEPTED_WRITES, MERGED_PUBLICATIONS

TRIAGE_DECISIONS = f"""
SELECT news_id, reply_id AS triage_reply_id, status, passed_triage, primary_tag, relevance_score
FROM ({DECIDED_QUEUE}) JOIN ({FIRST_PASS_VERDICTS}) USING (news_id)
"""

SLOT_STANDINGS = f"""
SELECT slot, place, news_id, relevance_score, contenders
FROM ({SLOT_PICKS})
JOIN (SELECT slot, count(*) AS contenders FROM ({SLOT_CANDIDATES}) GROUP BY slot) USING (slot)
"""

MERGED_WRITES = f"""
SELECT news_id, headline, slug, image_url, publication_status, published_at,
       embedding_norm IS NOT NULL AS has_embedding, created_at, updated_at,
       coalesce(applied, 0) AS writes_applied
FROM ({MERGED_PUBLICATIONS})
LEFT JOIN (SELECT news_id, count(*) AS applied FROM ({ACCEPTED_WRITES}) GROUP BY news_id) USING (news_id)
"""

DUPLICATE_VERDICTS = f"""
WITH vectors AS MATERIALIZED (SELECT news_id, embedded_at, {VECTOR} AS vector FROM article_embeddings),
best AS (
    SELECT a.news_id, b.news_id AS dup_news_id, list_cosine_similarity(a.vector, b.vector) AS sim
    FROM vectors a JOIN vectors b ON b.embedded_at BETWEEN a.embedded_at - INTERVAL 120 HOUR AND a.embedded_at
    WHERE (b.embedded_at, b.news_id) < (a.embedded_at, a.news_id) AND sim >= 0.62
    QUALIFY row_number() OVER (PARTITION BY a.news_id ORDER BY round(sim, 9) DESC, b.news_id) = 1)
SELECT news_id, CASE WHEN sim >= 0.80 THEN 'high' WHEN sim >= 0.62 THEN 'gray' ELSE 'none' END AS zone,
       dup_news_id, sim
FROM vectors LEFT JOIN best USING (news_id)
"""

SITEMAP_HEALTH = """
SELECT timezone('UTC', ran_at)::DATE AS run_date, run_type, count(*) AS runs,
       count(*) FILTER (committed) AS commits, count(error_message) AS errors,
       max(abs(divergence_count::BIGINT)) AS max_divergence,
       last(url_count ORDER BY ran_at, id) FILTER (committed) AS last_url_count,
       last(xml_hash ORDER BY ran_at, id) FILTER (committed) AS last_xml_hash
FROM sitemap_log GROUP BY 1, 2
"""

FEED_OUTAGES = """
WITH failures AS (
    SELECT *, fetched_at > lag(fetched_at) OVER in_order + INTERVAL 90 MINUTE AS starts_anew
    FROM (SELECT DISTINCT * FROM feed_payloads WHERE http_status IS DISTINCT FROM 200)
    WINDOW in_order AS (PARTITION BY source_name ORDER BY fetched_at, payload_id))
SELECT source_name, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failed_polls,
       count(*) FILTER (http_status IS NULL) AS timeouts
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY source_name ORDER BY fetched_at) AS outage
      FROM failures)
GROUP BY source_name, outage
"""
