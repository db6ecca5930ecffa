"""DuckDB SQL query that computes the expected result of finalizing an interrupted publishing run."""

from newsloom.plans.common_sql import NOW

CLOSED_POOL = f"""
SELECT news_id, action,
       CASE action WHEN 'marked' THEN 'published' WHEN 'closed' THEN 'rejected' ELSE status END AS status,
       if(action = 'closed', 'rejected_nao_top3', qa_flags) AS qa_flags,
       if(action = 'kept', updated_at, {NOW}) AS updated_at
FROM (SELECT *, CASE WHEN status != 'approved' THEN 'kept'
                     WHEN news_id IN (SELECT news_id FROM published_news) THEN 'marked'
                     ELSE 'closed' END AS action
      FROM raw_news)
"""
