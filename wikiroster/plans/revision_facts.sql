-- Facts of every article revision.
WITH revs AS (
  SELECT rev_id, page_id, title, rev_timestamp, text FROM (
    SELECT revision.id AS rev_id, page_id, title, revision."timestamp" AS rev_timestamp, revision."text"._VALUE AS text,
      row_number() OVER (PARTITION BY revision.id ORDER BY dump_file DESC, page_id DESC NULLS LAST, title DESC,
        revision."timestamp" DESC NULLS LAST, revision."text"._VALUE DESC NULLS LAST) AS rn
    FROM wiki_pages WHERE ns = 0 AND revision.id IS NOT NULL) WHERE rn = 1),
g0 AS (
  SELECT rev_id, page_id, title, rev_timestamp, text, regexp_extract(regexp_extract(text, '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', 0) AS infobox FROM revs
  WHERE text IS NOT NULL AND (contains(text, '{{Infobox') OR contains(text, '{{infobox')) AND title = trim(regexp_replace(title, '[\t\n\v\f\r ]*\([^)]+\)$', ''), ' ')),
g1 AS (
  SELECT rev_id, page_id, title, rev_timestamp, trim(regexp_extract(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(regexp_replace(text, '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', '', 'g'), '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '\{\{[^{}]*\}\}', '', 'g'), '\[https?://[^\t\n\v\f\r \]]+[\t\n\v\f\r ]*([^\]]*)\]', '\1', 'g'), '\[\[(?:[^\]|]+\|)?([^\]]+)\]\]', '\1', 'g'), '\[\d+\]', '', 'g'), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '[\t\n\v\f\r ]+', ' ', 'g'), '([^.!?]*[.!?])', 1), ' ') AS description,
         (CASE WHEN regexp_matches(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})') AND try_strptime(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 1) || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 3), 2, '0'), '%Y-%m-%d') IS NOT NULL THEN regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 1) || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 3), 2, '0') ELSE '' END) AS born,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*occupation[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '\[\[([^\]|]+)(?:\|[^\]]+)?\]\]', '\1', 'g'), '\{\{[^{}]*\}\}', '', 'g'), ' ') AS occupation,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth_?place[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '\[\[([^\]|]+)(?:\|[^\]]+)?\]\]', '\1', 'g'), '\{\{[^{}]*\}\}', '', 'g'), ' ') AS birthplace
  FROM g0 WHERE infobox <> '')
SELECT rev_id, page_id, title, (rev_timestamp AT TIME ZONE 'UTC') AS rev_timestamp, description, born, occupation, birthplace
FROM g1 WHERE description <> '' OR born <> '' OR occupation <> '' OR birthplace <> ''
