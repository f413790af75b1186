-- Postings of the documents corpus.
WITH fields AS (SELECT doc_id AS doc_id, 'text' AS field, text AS value FROM documents WHERE text IS NOT NULL AND text <> '' UNION ALL SELECT doc_id AS doc_id, 'lang' AS field, lang AS value FROM documents WHERE lang IS NOT NULL AND lang <> '' UNION ALL SELECT doc_id AS doc_id, 'source' AS field, source AS value FROM documents WHERE source IS NOT NULL AND source <> ''),
toks AS (
  SELECT doc_id, field, t.term, t.pos FROM (
    SELECT doc_id, field, regexp_extract_all(lower(value), '_*(?:(?:[\p{L}\p{M}]+(?:[''’.:][\p{L}\p{M}]+)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*)_*)+') AS arr FROM fields) s,
  LATERAL (SELECT unnest(arr) AS term, unnest(range(0, len(arr))) AS pos) t),
dls AS (SELECT field, doc_id, count(*) AS dl FROM toks GROUP BY field, doc_id)
SELECT field, term, doc_id, CAST(count(*) AS INTEGER) AS tf, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions,
       CAST(max(dl) AS INTEGER) AS dl
FROM toks JOIN dls USING (doc_id, field) GROUP BY field, term, doc_id
