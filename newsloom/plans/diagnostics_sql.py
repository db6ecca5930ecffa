"""Expected results of the health reports, in DuckDB SQL."""

from newsloom.plans.common_sql import (
    EVER_APPROVED,
    NOW,
    VECTOR,
    json_boolean,
    json_object,
    string,
)

STATUS_COUNTS = """
SELECT status, count(*) AS article_count, (row_number() OVER (ORDER BY count(*) DESC, status))::INT AS place
FROM raw_news GROUP BY status
"""

VERDICT_COUNTS = (
    "SELECT status, passed_triage, count(*) AS article_count FROM raw_news GROUP BY ALL"
)

APPROVED_SCORES = """
SELECT count(*) AS approved_count, avg(relevance_score)::DECIMAL(18, 10)::DECIMAL(5, 1) AS avg_score,
       max(relevance_score) AS max_score, min(relevance_score) AS min_score
FROM raw_news WHERE status = 'approved'
"""

EMBEDDING_COVERAGE = f"""
SELECT count(*) AS total, count(embedding) AS with_embedding, count({VECTOR}) AS usable,
       count(*) FILTER (publication_status = 'published' AND embedding IS NULL
                        AND published_at >= {NOW} - INTERVAL 120 HOUR) AS blind_spots
FROM published_news
"""

REVIEW_LIST = """
SELECT news_id, (row_number() OVER (ORDER BY created_at DESC, news_id))::INT AS place, created_at,
       source_name, headline_original, qa_flags
FROM raw_news WHERE contains(qa_flags, 'REVISAR') QUALIFY place <= 50
"""

SOURCE_FUNNEL = f"""
SELECT source_name, date_trunc('week', timezone('America/Sao_Paulo', created_at))::DATE AS week_start,
       count(*) AS collected, count(*) FILTER (status IN ('pending', 'triagem_llm')) AS waiting,
       count(*) FILTER (qa_flags = 'rejected_keyword') AS keyword_rejected,
       count(*) FILTER (starts_with(qa_flags, 'rejected_triagem')) AS triage_rejected,
       count(*) FILTER (starts_with(qa_flags, 'rejected_verifica')) AS verify_rejected,
       count(*) FILTER {EVER_APPROVED} AS ever_approved,
       count(*) FILTER (news_id IN (SELECT news_id FROM published_news)) AS reached_site,
       keyword_rejected / collected AS keyword_reject_rate
FROM raw_news GROUP BY 1, 2
"""

STAGE_DELAYS = """
SELECT source_name, stage, micros / 1e6 AS seconds
FROM (UNPIVOT (SELECT r.source_name, epoch_us(collected_at) - epoch_us(published_source_at) AS collect,
                      epoch_us(p.published_at) - epoch_us(r.created_at) AS publish,
                      epoch_us(sitemap_included_at) - epoch_us(p.published_at) AS "index"
               FROM raw_news r LEFT JOIN published_news p USING (news_id)
               LEFT JOIN sitemap_urls USING (news_id))
      ON collect, publish, "index" INTO NAME stage VALUE micros)
"""

REPLY_QUALITY = f"""
WITH replies AS (
    SELECT *, {json_object("reply_text")} AS doc,
           row_number() OVER (PARTITION BY news_id, task ORDER BY replied_at, reply_id) AS attempt
    FROM (SELECT DISTINCT * FROM model_replies))
SELECT task, timezone('UTC', replied_at)::DATE AS reply_date, count(*) AS replies,
       count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (doc IS NULL) AS unreadable,
       count(doc) FILTER (CASE task WHEN 'triage' THEN {json_boolean("relevante")} IS NULL
                                    WHEN 'verify' THEN {json_boolean("relevante_confirmado")} IS NULL
                                    WHEN 'dedup' THEN {json_boolean("mesmo_evento")} IS NULL
                                    WHEN 'summary' THEN {string("resumo")} IS NULL END) AS off_schema
FROM replies GROUP BY 1, 2
"""

TABLE_INCONSISTENCIES = f"""
SELECT news_id, 'article_missing' AS problem FROM raw_news ANTI JOIN published_news USING (news_id)
    WHERE status = 'published'
UNION ALL SELECT news_id, 'raw_missing' FROM published_news ANTI JOIN raw_news USING (news_id)
UNION ALL SELECT news_id, 'raw_not_marked' FROM published_news JOIN raw_news USING (news_id)
    WHERE status != 'published'
UNION ALL SELECT news_id, 'overdue' FROM published_news
    WHERE publication_status = 'published' AND published_at + INTERVAL 720 HOUR <= {NOW}
UNION ALL SELECT news_id, 'not_archived' FROM published_news ANTI JOIN expired_news USING (news_id)
    WHERE publication_status = 'expired'
UNION ALL SELECT news_id, 'archived_but_live' FROM published_news JOIN expired_news USING (news_id)
    WHERE publication_status = 'published'
UNION ALL SELECT news_id, 'archive_orphan' FROM expired_news ANTI JOIN published_news USING (news_id)
UNION ALL SELECT news_id, 'address_orphan' FROM sitemap_urls ANTI JOIN published_news USING (news_id)
UNION ALL SELECT news_id, 'address_stale' FROM sitemap_urls u JOIN published_news p USING (news_id)
    WHERE u.slug IS DISTINCT FROM p.slug OR u.category IS DISTINCT FROM p.category
"""
