"""Shared DuckDB SQL fragments for the queries that compute expected results.

The queries assume the default settings. They use brute force for clarity and share no code with the
Spark plans they validate.
"""

NOW = "TIMESTAMPTZ '2025-03-31 10:00:00+00'"
CATEGORIES = """('insolvencia', 'reestruturacao', 'desinvestimento', 'ma', 'emissao', 'captacao',
                 'governanca', 'liquidez')"""
INDEXABLE = f"(status = 'published' AND is_indexable AND expires_at > {NOW})"
EVER_APPROVED = (
    "(status IN ('approved', 'published') OR qa_flags = 'rejected_nao_top3')"
)


def words(text: str) -> str:
    return rf"regexp_extract_all(lower(strip_accents(coalesce({text}, ''))), '[\p{{L}}\p{{N}}]+')"


def has_term(term: str, *texts: str) -> str:
    conditions = (
        f"contains(' ' || array_to_string({words(text)}, ' ') || ' ', ' ' || {term} || ' ')"
        for text in texts
    )
    return f"coalesce({' OR '.join(conditions)}, false)"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def latest_reply(task: str) -> str:
    """Return a subquery for each article's latest reply to a task; ``doc`` is its text if that is a JSON object."""
    return f"""(SELECT news_id, reply_id, reply_text, {json_object("reply_text")} AS doc
        FROM model_replies WHERE task = '{task}'
        QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY replied_at DESC, reply_id DESC) = 1)"""


def json_boolean(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'BOOLEAN' THEN (doc ->> '$.{field}') = 'true' END"


def string(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


def number(field: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> '$.{field}' AS DECIMAL(24, 12)) END"""


def trigrams(headline: str) -> str:
    return rf"""list_distinct(flatten(list_transform(
        regexp_extract_all(lower(coalesce({headline}, '')), '[\p{{L}}\p{{N}}]+'),
        lambda w: list_transform(range(1, length(w) + 2), lambda i: substring('  ' || w || ' ', i, 3)))))"""


def slot(timestamp: str) -> str:
    local_time = f"timezone('America/Sao_Paulo', {timestamp})"
    return f"""timezone('America/Sao_Paulo', list_min(list_filter(
        list_transform(range(5), lambda d: {local_time}::DATE + d::INT + INTERVAL 7 HOUR),
        lambda s: s >= {local_time} AND isodow(s) <= 5)))"""


def rounded(value: str) -> str:
    return f"round(({value})::DECIMAL(18, 12), 3)::DOUBLE"


VECTOR = """CASE WHEN len(embedding) = 1536 AND len(list_filter(embedding, lambda x: isfinite(x))) = 1536
    AND len(list_filter(embedding, lambda x: x != 0)) > 0 THEN embedding::DOUBLE[] END"""

# Cosine and trigram Jaccard similarity. Expects table aliases a and b, each with vector and grams columns.
SIMILARITY_MEASURES = """list_cosine_similarity(a.vector, b.vector) AS sim,
    len(list_intersect(a.grams, b.grams)) / greatest(len(list_distinct(a.grams || b.grams)), 1) AS trgm"""
ZONE = "CASE WHEN sim >= 0.80 OR trgm >= 0.55 THEN 'high' WHEN sim >= 0.62 THEN 'gray' ELSE 'none' END"
MATCH_STRENGTH_ORDER = "round(greatest(sim, trgm), 9) DESC, dup_news_id"

BATCH_CTE = f"""batch AS MATERIALIZED (
    SELECT r.*, {VECTOR} AS vector, {trigrams("headline_original")} AS grams, {slot("created_at")} AS slot
    FROM raw_news r LEFT JOIN article_embeddings USING (news_id) WHERE status = 'approved')"""
ARTICLES_CTE = f"""articles AS MATERIALIZED (
    SELECT * EXCLUDE (embedding), {VECTOR} AS vector, {trigrams("headline")} AS grams,
           publication_status = 'published' AND embedding IS NOT NULL AS visible
    FROM published_news)"""
