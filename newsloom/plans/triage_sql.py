"""DuckDB SQL queries that compute the expected results of the triage plans."""

from newsloom.plans.common_sql import (
    CATEGORIES,
    NOW,
    json_boolean,
    has_term,
    latest_reply,
    number,
    string,
    words,
)

_QUEUE = "(SELECT * FROM raw_news WHERE status = 'triagem_llm')"
_TEXT = "left(coalesce(nullif(raw_content, ''), summary_original, ''), 4000)"
_REQUEST = (
    f"concat('TÍTULO: ', headline_original, chr(10), chr(10), 'TEXTO: ', {_TEXT})"
)
_DISTRESS_SIGNAL = f"""list_filter(
    ['recuperacao judicial', 'recuperacao extrajudicial', 'falencia', 'liquidacao', 'default', 'intervencao'],
    lambda term: {has_term("term", "headline_original", "summary_original", "raw_content")})[1]"""

FIRST_PASS_VERDICTS = f"""
SELECT news_id, reply_id,
       CASE WHEN {json_boolean("relevante")} AND {string("categoria")} IN {CATEGORIES} THEN 'passed'
            WHEN NOT {json_boolean("relevante")} THEN 'rejected' ELSE 'invalid' END AS verdict,
       if(verdict = 'passed', {string("categoria")}, NULL) AS category,
       CASE verdict WHEN 'passed' THEN '' WHEN 'invalid' THEN 'rejected_schema'
            ELSE concat('rejected_triagem: ', {string("justificativa")}) END AS qa_flags
FROM {latest_reply("triage")} SEMI JOIN {_QUEUE} USING (news_id)
"""

RESOLVED_SCORES = f"""
WITH audits AS (
    SELECT news_id, {json_boolean("relevante_confirmado")} AS confirmed, {string("categoria_correta")} AS tag,
           {number("score_core")} AS core, {number("score_materialidade")} AS weight,
           {string("observacao")} AS remark, coalesce(confirmed AND tag IN {CATEGORIES}, false) AS approved,
           coalesce(core BETWEEN 0 AND 100 AND weight BETWEEN 0 AND 100, false) AS scored
    FROM {latest_reply("verify")}
    WHERE news_id IN (SELECT news_id FROM ({FIRST_PASS_VERDICTS}) WHERE verdict = 'passed'))
SELECT news_id, if(approved, 'approved', 'rejected') AS status, if(approved, tag, NULL) AS category,
       if(approved, if(scored, round(0.6 * core + 0.4 * weight, 2), 50), 0)::DECIMAL(5, 2) AS relevance_score,
       approved AND NOT scored AS used_fallback,
       CASE WHEN approved THEN '' WHEN NOT confirmed THEN concat('rejected_verifica: ', remark)
            ELSE 'rejected_schema' END AS qa_flags
FROM audits
"""

_JOINED_PASSES = f"""{_QUEUE} q LEFT JOIN ({FIRST_PASS_VERDICTS}) v USING (news_id)
    LEFT JOIN ({RESOLVED_SCORES}) s USING (news_id)"""

DECIDED_QUEUE = f"""
SELECT news_id, if(verdict != 'passed', 'rejected', coalesce(s.status, 'triagem_llm')) AS status,
       verdict = 'passed' AS passed_triage, coalesce(s.category, primary_tag) AS primary_tag,
       if(s.status = 'approved', s.relevance_score, q.relevance_score) AS relevance_score,
       coalesce(verdict = 'rejected' AND {_DISTRESS_SIGNAL} IS NOT NULL, false) AS needs_review
FROM {_JOINED_PASSES}
"""

PENDING_ARTICLES = f"""
SELECT news_id, source_name, created_at,
       CASE WHEN verdict IS NULL THEN 'triage' WHEN verdict = 'passed' AND s.status IS NULL THEN 'verify'
            ELSE 'decision' END AS waits_for
FROM {_JOINED_PASSES}
"""

MODEL_REQUESTS = f"""
SELECT news_id, 'triage' AS task, {_REQUEST} AS request FROM {_QUEUE}
UNION ALL
SELECT news_id, 'verify',
       concat({_REQUEST}, chr(10), chr(10), 'CATEGORIA SUGERIDA PELA PRIMEIRA ANÁLISE: ', v.category)
FROM {_JOINED_PASSES} WHERE verdict = 'passed'
"""

DRY_RUN_REPLIES = f"""
SELECT news_id, if({json_boolean("relevante")} IS NULL, 'called', 'stored') AS origin,
       if(origin = 'stored', r.reply_text, sha256({_REQUEST})) AS reply_text
FROM {_QUEUE} LEFT JOIN {latest_reply("triage")} r USING (news_id)
"""

CATEGORY_AGREEMENT = f"""
SELECT v.category AS first_category,
       coalesce(s.category, if(s.qa_flags = 'rejected_schema', 'invalid', 'unconfirmed')) AS outcome,
       count(*) AS articles, count(*) FILTER (s.relevance_score >= 80) AS above_gate,
       count(*) / sum(count(*)) OVER (PARTITION BY v.category) AS share
FROM {_JOINED_PASSES} WHERE s.status IS NOT NULL GROUP BY 1, 2
"""

DISTRESS_FLAGS = f"""
WITH rejects AS (
    SELECT news_id, qa_flags AS flags, {_DISTRESS_SIGNAL} AS distress_term,
           distress_term IS NOT NULL AND starts_with(qa_flags, 'rejected_triagem:') AS newly_flagged
    FROM raw_news WHERE status = 'rejected' AND regexp_matches(qa_flags, '^rejected_triagem(_REVISAR)?:'))
SELECT news_id, distress_term, if(newly_flagged, regexp_replace(flags, ':', '_REVISAR:'), flags) AS qa_flags,
       newly_flagged
FROM rejects
"""

RULE_VERDICTS = f"""
WITH texts AS (
    SELECT news_id,
           concat(' ', array_to_string({words(f"concat(headline_original, ' ', {_TEXT})")}, ' '), ' ') AS t
    FROM {_QUEUE})
SELECT news_id,
       CASE WHEN regexp_matches(t, ' (recuperacao judicial|falencia|intervencao|liquidacao|default) ')
            THEN 'insolvencia'
            WHEN regexp_matches(t, ' (renegociacao|alongamento|turnaround|waiver|dip) ')
            THEN 'reestruturacao'
            WHEN regexp_matches(t, ' venda ') THEN 'desinvestimento'
            WHEN regexp_matches(t, ' (aquisicao|fusao|joint venture) ') THEN 'ma'
            WHEN regexp_matches(t, ' (debentures|bonds|cri|cra) ') THEN 'emissao'
            WHEN regexp_matches(t, ' (ipo|follow on|aporte|aumento de capital) ') THEN 'captacao'
            WHEN regexp_matches(t, ' (cisao|opa|acordo de acionistas|fechamento de capital) ')
            THEN 'governanca'
            WHEN regexp_matches(t, ' (linha de credito|liquidez) ') THEN 'liquidez' END AS category,
       CASE WHEN category IS NULL THEN 'no_event'
            WHEN regexp_matches(t, ' (agenda|radar|destaques|entrevista|previa|trimestral) ')
                 OR regexp_matches(t, ' (recomendacao|estuda|planeja) ') THEN 'excluded'
            WHEN contains(t, ' brasil') THEN 'relevant' ELSE 'no_brazil_link' END AS verdict
FROM texts
"""

RULE_SCORE_BANDS = rf"""
WITH passed AS (SELECT * FROM raw_news WHERE passed_triage),
mentions AS (
    SELECT news_id, unnest(regexp_extract_all(lower(strip_accents(text)),
        'r\$[\s\p{{Z}}]*(\d+(\.\d{{3}})*(,\d+)?[\s\p{{Z}}]*[\p{{L}}\p{{N}}]*)', 1)) AS mention
    FROM (SELECT news_id, unnest([headline_original, summary_original]) AS text FROM passed)),
amounts AS (
    SELECT news_id, max(
        replace(replace(regexp_extract(mention, '[\d.,]+'), '.', ''), ',', '.')::DECIMAL(24, 6)
        * CASE WHEN regexp_full_match(mention, '[^a-z]*mil') THEN 1000
               WHEN regexp_full_match(mention, '[^a-z]*mi(lhao|lhoes)?') THEN 1000000
               WHEN regexp_full_match(mention, '[^a-z]*bi(lhao|lhoes)?') THEN 1000000000 ELSE 1 END)::DOUBLE AS amount
    FROM mentions GROUP BY news_id)
SELECT news_id, amount,
       CASE WHEN amount >= 1e9 THEN '85-100' WHEN amount >= 1e8 THEN '60-84'
            WHEN amount >= 1e7 THEN '30-59' ELSE '0-29' END AS materiality_band,
       CASE WHEN primary_tag IN ('insolvencia', 'reestruturacao') THEN '85-100'
            WHEN primary_tag IN ('desinvestimento', 'ma') THEN '60-84'
            WHEN primary_tag IN {CATEGORIES} THEN '30-59' ELSE '0-29' END AS core_band,
       list_has_any({words("headline_original")} || {words("summary_original")},
                    ['previa', 'trimestral', 'entrevista', 'quer', 'planeja', 'busca', 'estuda']) AS capped
FROM passed LEFT JOIN amounts USING (news_id)
"""

REVIEW_OUTCOMES = f"""
WITH latest AS (
    SELECT * FROM review_verdicts
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY reviewed_at DESC, review_id DESC) = 1
), reviewed AS (
    SELECT *, CASE WHEN created_at IS NULL THEN 'unknown_article'
                   WHEN status != 'rejected' OR coalesce(qa_flags, '') NOT LIKE '%REVISAR%' THEN 'not_in_review'
                   WHEN decision = 'dismiss' THEN 'dismissed'
                   WHEN decision = 'rescue' AND category IN {CATEGORIES} THEN 'rescued' ELSE 'invalid' END AS outcome
    FROM latest LEFT JOIN raw_news USING (news_id)
)
SELECT news_id, review_id, outcome, status, qa_flags, passed_triage, primary_tag, relevance_score, updated_at
FROM reviewed WHERE outcome != 'rescued'
UNION ALL
SELECT news_id, review_id, outcome, 'approved', '', passed_triage, category,
       if(score > 0 AND score <= 100, score, 50)::DECIMAL(5,2), {NOW}
FROM reviewed WHERE outcome = 'rescued'
"""
