WITH t AS (SELECT doc_id, string_split(text, ',') AS toks FROM documents WHERE text IS NOT NULL AND trim(text, ' ') <> ''),
u AS (SELECT doc_id, unnest(range(1, len(toks) + 1)) AS pos, toks FROM t)
SELECT doc_id, CAST(pos AS BIGINT) AS pos, trim(toks[pos], ' ') AS value FROM u
