WITH found AS (
  SELECT brief_id, regexp_extract_all(text, '\p{Nd}[\p{Nd},]*(?:\.\p{Nd}+)?') AS toks
  FROM briefs WHERE text IS NOT NULL
), flat AS (
  SELECT brief_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS position FROM found
)
SELECT brief_id, CAST(position AS INTEGER) AS position, token, replace(token, ',', '') AS plain FROM flat
