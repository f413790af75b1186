-- Per-document BM25 for jazz singer.
WITH fields AS (SELECT entry_id AS doc_id, 'name' AS field, name AS value FROM roster WHERE name IS NOT NULL AND name <> '' UNION ALL SELECT entry_id AS doc_id, 'born' AS field, born AS value FROM roster WHERE born IS NOT NULL AND born <> '' UNION ALL SELECT entry_id AS doc_id, 'died' AS field, died AS value FROM roster WHERE died IS NOT NULL AND died <> '' UNION ALL SELECT entry_id AS doc_id, 'gender' AS field, gender AS value FROM roster WHERE gender IS NOT NULL AND gender <> '' UNION ALL SELECT entry_id AS doc_id, 'nationality' AS field, nationality AS value FROM roster WHERE nationality IS NOT NULL AND nationality <> '' UNION ALL SELECT entry_id AS doc_id, 'occupation' AS field, occupation AS value FROM roster WHERE occupation IS NOT NULL AND occupation <> '' UNION ALL SELECT entry_id AS doc_id, 'birthplace' AS field, birthplace AS value FROM roster WHERE birthplace IS NOT NULL AND birthplace <> '' UNION ALL SELECT entry_id AS doc_id, 'description' AS field, description AS value FROM roster WHERE description IS NOT NULL AND description <> ''),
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
  FROM post p JOIN dls d USING (field, doc_id) JOIN fstats s USING (field) JOIN tstats t USING (field, term))
SELECT doc_id, sum((idf * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)))) AS score FROM scored WHERE term IN ('jazz', 'singer') GROUP BY doc_id
