-- Top ten enriched people per plain request.
WITH art AS (
  SELECT title, page_id, rev_id, rev_timestamp, text FROM (
    SELECT title, page_id, revision.id AS rev_id, revision."timestamp" AS rev_timestamp,
           revision."text"._VALUE AS text,
           row_number() OVER (PARTITION BY title ORDER BY revision."timestamp" DESC NULLS LAST,
             revision.id DESC NULLS LAST, dump_file DESC, page_id DESC NULLS LAST,
             revision."text"._VALUE DESC NULLS LAST) AS rn
    FROM wiki_pages WHERE ns = 0) WHERE rn = 1),
f0 AS (
  SELECT title AS name, text, regexp_extract(regexp_extract(text, '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', 0) AS infobox FROM art
  WHERE text IS NOT NULL AND (contains(text, '{{Infobox') OR contains(text, '{{infobox')) AND title = trim(regexp_replace(title, '[\t\n\v\f\r ]*\([^)]+\)$', ''), ' ')),
f1 AS (
  SELECT name, trim(regexp_extract(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(regexp_replace(text, '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', '', 'g'), '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '\{\{[^{}]*\}\}', '', 'g'), '\[https?://[^\t\n\v\f\r \]]+[\t\n\v\f\r ]*([^\]]*)\]', '\1', 'g'), '\[\[(?:[^\]|]+\|)?([^\]]+)\]\]', '\1', 'g'), '\[\d+\]', '', 'g'), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '[\t\n\v\f\r ]+', ' ', 'g'), '([^.!?]*[.!?])', 1), ' ') AS description,
         (CASE WHEN regexp_matches(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})') AND try_strptime(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 1) || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 3), 2, '0'), '%Y-%m-%d') IS NOT NULL THEN regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 1) || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 3), 2, '0') ELSE '' END) AS born,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*occupation[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '\[\[([^\]|]+)(?:\|[^\]]+)?\]\]', '\1', 'g'), '\{\{[^{}]*\}\}', '', 'g'), ' ') AS occupation,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth_?place[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '\[\[([^\]|]+)(?:\|[^\]]+)?\]\]', '\1', 'g'), '\{\{[^{}]*\}\}', '', 'g'), ' ') AS birthplace
  FROM f0 WHERE infobox <> ''),
facts AS (SELECT * FROM f1 WHERE description <> '' OR born <> '' OR occupation <> '' OR birthplace <> ''),
attached AS (
  SELECT r.*, f.name AS fact_name, f.description AS wiki_description, f.born AS wiki_born,
         f.occupation AS wiki_occupation, f.birthplace AS wiki_birthplace
  FROM roster r LEFT JOIN facts f ON r.name = f.name),
merged AS (SELECT entry_id, name, (CASE WHEN (born IS NULL OR trim(born, ' ') = '') THEN wiki_born WHEN NOT (wiki_born IS NULL OR trim(wiki_born, ' ') = '') AND born <> wiki_born THEN wiki_born ELSE born END) AS born, died, gender, nationality,
       (CASE WHEN (occupation IS NULL OR trim(occupation, ' ') = '') THEN wiki_occupation WHEN NOT (wiki_occupation IS NULL OR trim(wiki_occupation, ' ') = '') AND occupation <> wiki_occupation THEN wiki_occupation ELSE occupation END) AS occupation,
       (CASE WHEN (birthplace IS NULL OR trim(birthplace, ' ') = '') THEN wiki_birthplace WHEN NOT (wiki_birthplace IS NULL OR trim(wiki_birthplace, ' ') = '') AND birthplace <> wiki_birthplace THEN wiki_birthplace ELSE birthplace END) AS birthplace,
       (CASE WHEN (description IS NULL OR trim(description, ' ') = '') THEN wiki_description ELSE description END) AS description
FROM attached),
fields AS (SELECT entry_id AS doc_id, 'name' AS field, name AS value FROM merged WHERE name IS NOT NULL AND name <> '' UNION ALL SELECT entry_id AS doc_id, 'born' AS field, born AS value FROM merged WHERE born IS NOT NULL AND born <> '' UNION ALL SELECT entry_id AS doc_id, 'died' AS field, died AS value FROM merged WHERE died IS NOT NULL AND died <> '' UNION ALL SELECT entry_id AS doc_id, 'gender' AS field, gender AS value FROM merged WHERE gender IS NOT NULL AND gender <> '' UNION ALL SELECT entry_id AS doc_id, 'nationality' AS field, nationality AS value FROM merged WHERE nationality IS NOT NULL AND nationality <> '' UNION ALL SELECT entry_id AS doc_id, 'occupation' AS field, occupation AS value FROM merged WHERE occupation IS NOT NULL AND occupation <> '' UNION ALL SELECT entry_id AS doc_id, 'birthplace' AS field, birthplace AS value FROM merged WHERE birthplace IS NOT NULL AND birthplace <> '' UNION ALL SELECT entry_id AS doc_id, 'description' AS field, description AS value FROM merged WHERE description IS NOT NULL AND description <> ''),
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
reqs AS (SELECT request_id, any_value(issued_at) AS issued_at, any_value(query_text) AS query_text FROM search_requests GROUP BY request_id),
plain AS (SELECT * FROM reqs WHERE regexp_full_match(query_text, '[\p{L}\p{M}\p{Nd}\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
          AND len(regexp_extract_all(lower(query_text), '_*(?:(?:[\p{L}\p{M}]+(?:[''’.:][\p{L}\p{M}]+)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*)_*)+')) > 0
          AND NOT regexp_matches(query_text, '(^|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])(AND|OR|NOT)([\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)')),
qterms AS (SELECT query_text, term, count(*) AS qtf FROM (SELECT DISTINCT query_text FROM plain) p, LATERAL (SELECT unnest(regexp_extract_all(lower(p.query_text), '_*(?:(?:[\p{L}\p{M}]+(?:[''’.:][\p{L}\p{M}]+)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*)_*)+')) AS term) GROUP BY query_text, term),
tscore AS (SELECT q.query_text, s.doc_id, sum((s.idf * s.tf / (s.tf + 1.2 * (0.25 + 0.75 * s.dl / s.avgdl))) * q.qtf) AS score
           FROM qterms q JOIN scored s ON s.term = q.term GROUP BY q.query_text, s.doc_id),
ranked AS (SELECT query_text, doc_id, score, row_number() OVER (PARTITION BY query_text ORDER BY round(score, 9) DESC, doc_id) AS rank FROM tscore)
SELECT p.request_id, CAST(r.rank AS INTEGER) AS rank, r.doc_id, r.score FROM plain p JOIN ranked r USING (query_text) WHERE r.rank <= 10
