-- ISO birth date of every infobox, or ''.
WITH art AS (
  SELECT title, page_id, rev_id, rev_timestamp, text FROM (
    SELECT title, page_id, revision.id AS rev_id, revision."timestamp" AS rev_timestamp,
           revision."text"._VALUE AS text,
           row_number() OVER (PARTITION BY title ORDER BY revision."timestamp" DESC NULLS LAST,
             revision.id DESC NULLS LAST, dump_file DESC, page_id DESC NULLS LAST,
             revision."text"._VALUE DESC NULLS LAST) AS rn
    FROM wiki_pages WHERE ns = 0) WHERE rn = 1),
boxed AS (SELECT title, regexp_extract(regexp_extract(text, '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', 0) AS infobox FROM art WHERE text IS NOT NULL)
SELECT title, (CASE WHEN regexp_matches(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})') AND try_strptime(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 1) || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 3), 2, '0'), '%Y-%m-%d') IS NOT NULL THEN regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 1) || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth[_ ]?date[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '(\d{4})\D+(\d{1,2})\D+(\d{1,2})', 3), 2, '0') ELSE '' END) AS born FROM boxed WHERE infobox <> ''
