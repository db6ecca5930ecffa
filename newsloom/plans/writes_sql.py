"""DuckDB SQL for the expected results of validating and applying pending writes."""

_NUMBER_PATTERN = r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*"


def _has_unique_conflict(column: str) -> str:
    return f"""EXISTS (FROM published_news p WHERE p.{column} = w.{column} AND p.news_id != w.news_id)
        OR EXISTS (FROM writes e WHERE e.{column} = w.{column} AND e.news_id != w.news_id
                   AND (e.sent_at, e.write_id) < (w.sent_at, w.write_id))"""


WRITE_VIOLATIONS = rf"""
WITH writes AS (SELECT DISTINCT * FROM published_writes),
tests AS (
    SELECT write_id, news_id, news_id IS NULL AS news_id_null, headline IS NULL AS headline_null,
           coalesce(publication_status NOT IN ('published', 'expired'), true) AS bad_status,
           try_cast(published_at AS TIMESTAMPTZ) IS NULL
               OR NOT regexp_full_match(published_at, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
               AS bad_published_at,
           NOT regexp_full_match(embedding, '\s*\[{_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*\]\s*')
               OR len(string_split(embedding, ',')) != 1536 AS bad_embedding,
           {_has_unique_conflict("slug")} AS slug_taken, {_has_unique_conflict("source_url")} AS source_url_taken
    FROM writes w)
SELECT write_id, violation, news_id
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (write_id, news_id)) INTO NAME violation VALUE broken) WHERE broken
"""

ACCEPTED_WRITES = f"SELECT DISTINCT * FROM published_writes ANTI JOIN ({WRITE_VIOLATIONS}) USING (write_id)"

MERGED_PUBLICATIONS = f"""
WITH last_writes AS (
    SELECT *, min(sent_at) OVER (PARTITION BY news_id) AS first_sent_at FROM ({ACCEPTED_WRITES})
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY sent_at DESC, write_id DESC) = 1),
merged AS (
    SELECT *, 'kept' AS action FROM published_news ANTI JOIN last_writes USING (news_id)
    UNION ALL BY NAME
    SELECT w.* REPLACE (w.published_at::TIMESTAMPTZ AS published_at, w.embedding::FLOAT[] AS embedding),
           if(p.news_id IS NULL, 'inserted', 'updated') AS action, p.expired_at,
           coalesce(p.created_at, first_sent_at) AS created_at, sent_at AS updated_at
    FROM last_writes w LEFT JOIN published_news p ON p.news_id = w.news_id)
SELECT news_id, action, headline, summary, summary_full, slug, file_path, source_url, image_url, source_name,
       category, publication_status, published_at, expired_at,
       sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) AS embedding_norm,
       created_at, updated_at
FROM merged
"""
