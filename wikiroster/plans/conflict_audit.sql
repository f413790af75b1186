-- Overridden fields with both values.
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
  FROM roster r LEFT JOIN facts f ON r.name = f.name)
SELECT entry_id, name, 'born' AS field, born AS roster_value, wiki_born AS page_value FROM attached WHERE (NOT (born IS NULL OR trim(born, ' ') = '') AND NOT (wiki_born IS NULL OR trim(wiki_born, ' ') = '') AND born <> wiki_born)
UNION ALL
SELECT entry_id, name, 'occupation' AS field, occupation AS roster_value, wiki_occupation AS page_value FROM attached WHERE (NOT (occupation IS NULL OR trim(occupation, ' ') = '') AND NOT (wiki_occupation IS NULL OR trim(wiki_occupation, ' ') = '') AND occupation <> wiki_occupation)
UNION ALL
SELECT entry_id, name, 'birthplace' AS field, birthplace AS roster_value, wiki_birthplace AS page_value FROM attached WHERE (NOT (birthplace IS NULL OR trim(birthplace, ' ') = '') AND NOT (wiki_birthplace IS NULL OR trim(wiki_birthplace, ' ') = '') AND birthplace <> wiki_birthplace)
