"""DuckDB SQL queries that compute the expected results of the keyword filter plans."""

from newsloom.plans.common_sql import NOW, words

_BLOCKED_TERMS = "['filme', 'cinema', 'hollywood', 'museu']"
_WORDS = f"({words('headline_original')} || {words('summary_original')})"

KEYWORD_FILTERED_ARTICLES = f"""
WITH found AS (SELECT *, list_intersect({_BLOCKED_TERMS}, {_WORDS}) AS terms FROM raw_news WHERE status = 'pending')
SELECT news_id, if(len(terms) > 0, 'rejected', 'triagem_llm') AS status,
       if(len(terms) > 0, 'rejected_keyword', '') AS qa_flags,
       coalesce(array_to_string(list_sort(terms), ','), '') AS matched_terms
FROM found
"""

REQUEUED_POOL = f"""
WITH judged AS (
    SELECT *, coalesce(status = 'rejected' AND qa_flags = 'rejected_keyword'
                       AND NOT list_has_any({_BLOCKED_TERMS}, {_WORDS}), false) AS requeued
    FROM raw_news)
SELECT news_id, requeued, if(requeued, 'triagem_llm', status) AS status,
       if(requeued, '', qa_flags) AS qa_flags, if(requeued, NULL, passed_triage) AS passed_triage,
       if(requeued, {NOW}, updated_at) AS updated_at
FROM judged
"""

TERM_AUDIT = f"""
WITH terms AS (SELECT unnest({_BLOCKED_TERMS} || ['estreia', 'exposicao']) AS term),
found AS (SELECT *, list_intersect({_BLOCKED_TERMS} || ['estreia', 'exposicao'], {_WORDS}) AS hits FROM raw_news)
SELECT term, list_contains({_BLOCKED_TERMS}, term) AS is_blocked, count(news_id) AS matches,
       count(*) FILTER (len(hits) = 1) AS sole_matches,
       count(*) FILTER (qa_flags = 'rejected_keyword') AS keyword_rejected,
       count(*) FILTER (passed_triage) AS passed,
       count(news_id) / nullif((SELECT count(*) FROM raw_news), 0) AS pool_share
FROM terms LEFT JOIN found ON list_contains(hits, term) GROUP BY term
"""

BLOCKLIST_CANDIDATES = f"""
SELECT word, count(*) AS articles, count(*) FILTER (NOT passed_triage) AS rejected,
       count(*) FILTER (status = 'published') AS published, rejected / articles AS reject_rate
FROM (SELECT *, unnest(list_distinct({words("headline_original")})) AS word FROM raw_news)
WHERE passed_triage IS NOT NULL AND length(word) >= 4
GROUP BY word HAVING articles >= 5 AND reject_rate >= 0.95
"""
