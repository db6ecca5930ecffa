"""DuckDB SQL query that computes the expected editorial columns of approved articles."""

from newsloom.plans.common_sql import CATEGORIES, latest_reply, string

EDITORIAL_COLUMNS = rf"""
WITH replies AS (
    SELECT *, trim({string("resumo")}, ' ' || chr(9) || chr(10) || chr(13)) AS written,
           coalesce(written != '', false) AS parsed, if(parsed, written, summary_original) AS summary_full
    FROM raw_news LEFT JOIN {latest_reply("summary")} USING (news_id) WHERE status = 'approved')
SELECT news_id, parsed, coalesce(headline_original, '') AS headline,
       regexp_replace(summary_full, '(?s)([.!?])[ \n].*', '\1') AS summary, summary_full,
       if(parsed AND {string("categoria")} IN {CATEGORIES}, {string("categoria")}, primary_tag) AS category
FROM replies
"""
