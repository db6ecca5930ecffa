"""DuckDB SQL queries that compute the expected results of the ranking reports."""

from newsloom.plans.common_sql import slot

RANKED_APPROVALS = """
SELECT news_id, row_number() OVER (ORDER BY relevance_score DESC, created_at, news_id) AS place,
       relevance_score, created_at, source_name, headline_original
FROM raw_news WHERE status = 'approved'
"""

ARTICLE_SLOTS = f"""
SELECT news_id, slot, timezone('America/Sao_Paulo', slot)::DATE AS slot_date,
       (epoch_us(slot) - epoch_us(created_at)) // 1000000 AS wait_seconds
FROM (SELECT *, {slot("created_at")} AS slot FROM raw_news)
"""

SLOT_CANDIDATES = f"""
SELECT {slot("created_at")} AS slot, news_id, source_name, relevance_score, created_at,
       coalesce(r.tier, 0.4) AS tier
FROM raw_news LEFT JOIN source_registry r USING (source_name)
WHERE status = 'approved' AND relevance_score >= 80
"""

SLOT_PICKS = f"""
SELECT slot, (row_number() OVER best_first)::INT AS place, news_id, source_name, relevance_score, tier
FROM ({SLOT_CANDIDATES})
WINDOW best_first AS (PARTITION BY slot ORDER BY relevance_score DESC, tier DESC, created_at, news_id)
QUALIFY place <= 3
"""
