-- First rule that drops each current article, or NULL.
WITH art AS (
  SELECT title, page_id, rev_id, rev_timestamp, text FROM (
    SELECT title, page_id, revision.id AS rev_id, revision."timestamp" AS rev_timestamp,
           revision."text"._VALUE AS text,
           row_number() OVER (PARTITION BY title ORDER BY revision."timestamp" DESC NULLS LAST,
             revision.id DESC NULLS LAST, dump_file DESC, page_id DESC NULLS LAST,
             revision."text"._VALUE DESC NULLS LAST) AS rn
    FROM wiki_pages WHERE ns = 0) WHERE rn = 1),
b AS (SELECT title, text, CASE WHEN text IS NULL THEN NULL ELSE regexp_extract(regexp_extract(text, '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', 0) END AS infobox FROM art)
SELECT title, CASE WHEN text IS NULL THEN 'no_text'
  WHEN NOT (contains(text, '{{Infobox') OR contains(text, '{{infobox')) THEN 'no_marker'
  WHEN title <> trim(regexp_replace(title, '[\t\n\v\f\r ]*\([^)]+\)$', ''), ' ') THEN 'qualified'
  WHEN infobox = '' THEN 'no_infobox'
  WHEN trim(regexp_extract(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(regexp_replace(text, '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', '', 'g'), '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '\{\{[^{}]*\}\}', '', 'g'), '\[https?://[^\t\n\v\f\r \]]+[\t\n\v\f\r ]*([^\]]*)\]', '\1', 'g'), '\[\[(?:[^\]|]+\|)?([^\]]+)\]\]', '\1', 'g'), '\[\d+\]', '', 'g'), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '[\t\n\v\f\r ]+', ' ', 'g'), '([^.!?]*[.!?])', 1), ' ') = '' AND (CASE WHEN regexp_matches(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})') AND try_strptime(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 1) || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 3), 2, '0'), '%Y-%m-%d') IS NOT NULL THEN regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 1) || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 3), 2, '0') ELSE '' END) = '' AND trim(regexp_replace(regexp_replace(regexp_replace(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*occupation[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '\[\[([^\]|]+)(?:\|[^\]]+)?\]\]', '\1', 'g'), '\{\{[^{}]*\}\}', '', 'g'), ' ') = '' AND trim(regexp_replace(regexp_replace(regexp_replace(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth_?place[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '\[\[([^\]|]+)(?:\|[^\]]+)?\]\]', '\1', 'g'), '\{\{[^{}]*\}\}', '', 'g'), ' ') = '' THEN 'no_fact' END AS reason
FROM b
