"""Expected results of the calibration reports, in DuckDB SQL."""

from newsloom.plans.common_sql import (
    ARTICLES_CTE,
    BATCH_CTE,
    EVER_APPROVED,
    SIMILARITY_MEASURES,
    NOW,
    MATCH_STRENGTH_ORDER,
    ZONE,
    rounded,
    slot,
)

LABELLED_PAIRS = f"""
WITH {ARTICLES_CTE},
pairs AS (
    SELECT least(k.id_a, k.id_b) AS id_a, greatest(k.id_a, k.id_b) AS id_b,
           first(k.is_duplicate ORDER BY labelled_at DESC, k.is_duplicate DESC)
               FILTER (k.is_duplicate IS NOT NULL) AS is_duplicate
    FROM known_pairs k WHERE k.id_a != k.id_b GROUP BY 1, 2)
SELECT pairs.*, {SIMILARITY_MEASURES} FROM pairs JOIN articles a ON a.news_id = id_a JOIN articles b ON b.news_id = id_b
"""

_RECENT_PAIRS = f"""
WITH {ARTICLES_CTE}, recent AS (FROM articles WHERE published_at >= {NOW} - INTERVAL 168 HOUR)
SELECT {SIMILARITY_MEASURES} FROM recent a JOIN recent b ON a.news_id < b.news_id
"""

COSINE_DISTRIBUTION = f"""
SELECT count(sim) AS pair_count, {rounded("avg(sim)")} AS mean_sim,
       {rounded("quantile_cont(sim, 0.5)")} AS p50, {rounded("quantile_cont(sim, 0.9)")} AS p90,
       {rounded("quantile_cont(sim, 0.95)")} AS p95, {rounded("quantile_cont(sim, 0.99)")} AS p99,
       {rounded("max(sim)")} AS max_sim
FROM ({_RECENT_PAIRS})
"""

TRIGRAM_DISTRIBUTION = f"""
SELECT count(*) AS pair_count, {rounded("quantile_cont(trgm, 0.9)")} AS p90,
       {rounded("quantile_cont(trgm, 0.99)")} AS p99, {rounded("max(trgm)")} AS max_trgm
FROM ({_RECENT_PAIRS})
"""

THRESHOLD_RANGES = f"""
WITH cosines AS ({COSINE_DISTRIBUTION}),
known AS (SELECT {rounded("median(sim)")} AS typical FROM ({LABELLED_PAIRS}) WHERE is_duplicate),
ranges(threshold, current_value, lower_bound, upper_bound) AS (
    SELECT 'sim_high', 0.80::DOUBLE, p99, typical FROM cosines, known
    UNION ALL SELECT 'sim_low', 0.62, p90, typical FROM cosines, known
    UNION ALL SELECT 'trgm_high', 0.55, p99, NULL FROM ({TRIGRAM_DISTRIBUTION}))
SELECT *, coalesce(current_value > lower_bound, true)
          AND coalesce(current_value < upper_bound, true) AS in_range
FROM ranges
"""

THRESHOLD_SWEEP = f"""
WITH trials AS (
    SELECT measure, pct::INT AS threshold_pct, is_duplicate,
           coalesce(if(measure = 'cosine', sim, trgm) >= pct / 100, false) AS flagged
    FROM (VALUES ('cosine'), ('trigram')) m(measure) CROSS JOIN range(30, 96) t(pct)
    LEFT JOIN ({LABELLED_PAIRS}) ON true),
scores AS (
    SELECT measure, threshold_pct,
           count(*) FILTER (flagged AND is_duplicate) AS tp,
           count(*) FILTER (flagged AND NOT is_duplicate) AS fp,
           count(*) FILTER (NOT flagged AND is_duplicate) AS fn,
           count(*) FILTER (NOT flagged AND NOT is_duplicate) AS tn,
           tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM trials GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY measure ORDER BY f1 DESC, threshold_pct DESC) = 1 AS is_best
FROM scores
"""

WINDOW_SWEEP = f"""
WITH {BATCH_CTE}, {ARTICLES_CTE}, windows AS (SELECT unnest([3, 4, 5, 7, 14, 30]) AS window_days),
candidates AS MATERIALIZED (
    FROM (SELECT a.news_id, b.news_id AS dup_news_id, published_at, {SIMILARITY_MEASURES}
          FROM batch a, articles b WHERE visible)
    WHERE sim >= 0.62 OR trgm >= 0.55),
best AS (
    SELECT window_days, {ZONE} AS zone
    FROM windows JOIN candidates ON published_at >= {NOW} - to_hours(24 * window_days)
    QUALIFY row_number() OVER (PARTITION BY window_days, news_id ORDER BY {MATCH_STRENGTH_ORDER}) = 1)
SELECT window_days, count(*) FILTER (zone = 'high') AS high_count,
       count(*) FILTER (zone = 'gray') AS gray_count, (SELECT count(*) FROM batch) - count(zone) AS none_count
FROM windows LEFT JOIN best USING (window_days) GROUP BY window_days
"""

GATE_SENSITIVITY = f"""
WITH ranked AS (
    SELECT slot, gate, relevance_score AS score,
           row_number() OVER (PARTITION BY slot, gate ORDER BY relevance_score DESC) AS place
    FROM (SELECT *, {slot("created_at")} AS slot, unnest([50, 60, 70, 75, 80, 85, 90, 95]) AS gate
          FROM raw_news WHERE {EVER_APPROVED})),
cuts AS (
    SELECT *, min(score) FILTER (score >= gate AND place <= 3) OVER (PARTITION BY slot, gate) AS cut_score
    FROM ranked)
SELECT slot, gate, count(*) AS candidates, count(*) FILTER (score >= gate) AS eligible,
       least(eligible, 3)::INT AS picks, cut_score,
       count(*) FILTER (score = cut_score AND place > 3) AS tied_out
FROM cuts GROUP BY slot, gate, cut_score
"""
