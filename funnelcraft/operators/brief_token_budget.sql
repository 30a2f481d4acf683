WITH b AS (
  SELECT b.brief_id, split_part(b.model, '/', 1) AS provider, length(coalesce(d.doc_json, '')) AS chars
  FROM briefs b LEFT JOIN metric_docs d ON d.doc_id = b.doc_id
  WHERE b.doc_id IS NOT NULL
)
SELECT b.brief_id, b.provider, CAST(b.chars // 4 AS BIGINT) AS input_tokens,
       CAST(coalesce(l.max_tokens, 1500) AS INTEGER) AS max_tokens,
       CAST(b.chars // 4 + coalesce(l.max_tokens, 1500) AS BIGINT) AS total_tokens,
       CAST(coalesce(l.token_budget, 8000) AS INTEGER) AS token_budget,
       b.chars // 4 + coalesce(l.max_tokens, 1500) > coalesce(l.token_budget, 8000) AS over_budget
FROM b LEFT JOIN provider_limits l ON l.provider = b.provider
ORDER BY b.brief_id
