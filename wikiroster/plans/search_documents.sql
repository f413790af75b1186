-- Ten best documents for nicht dans reth in text.
WITH fields AS (SELECT doc_id AS doc_id, 'text' AS field, text AS value FROM documents WHERE text IS NOT NULL AND text <> ''),
toks AS (
  SELECT doc_id, field, t.term, t.pos FROM (
    SELECT doc_id, field, regexp_extract_all(lower(value), '_*(?:(?:[\p{L}\p{M}]+(?:[''’.:][\p{L}\p{M}]+)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*)_*)+') AS arr FROM fields) s,
  LATERAL (SELECT unnest(arr) AS term, unnest(range(0, len(arr))) AS pos) t),
post AS (
  SELECT field, term, doc_id, count(*) AS tf FROM toks GROUP BY field, term, doc_id),
dls AS (SELECT field, doc_id, count(*) AS dl FROM toks GROUP BY field, doc_id),
fstats AS (SELECT field, count(*) AS n_docs, sum(dl) AS total_tokens, sum(dl) / count(*) AS avgdl FROM dls GROUP BY field),
tstats AS (SELECT field, term, count(*) AS df FROM post GROUP BY field, term),
scored AS (
  SELECT p.field, p.term, p.doc_id, p.tf, d.dl, s.avgdl,
         ln(1 + (s.n_docs - t.df + 0.5) / (t.df + 0.5)) AS idf
  FROM post p JOIN dls d USING (field, doc_id) JOIN fstats s USING (field) JOIN tstats t USING (field, term)),
d AS (SELECT doc_id, sum((idf * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)))) AS score FROM scored WHERE term IN ('nicht', 'dans', 'reth') GROUP BY doc_id)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, doc_id) AS INTEGER) AS rank, doc_id, score FROM d
ORDER BY round(score, 9) DESC, doc_id LIMIT 10
