-- Plain occupation and birthplace of every infobox.
WITH art AS (
  SELECT title, page_id, rev_id, rev_timestamp, text FROM (
    SELECT title, page_id, revision.id AS rev_id, revision."timestamp" AS rev_timestamp,
           revision."text"._VALUE AS text,
           row_number() OVER (PARTITION BY title ORDER BY revision."timestamp" DESC NULLS LAST,
             revision.id DESC NULLS LAST, dump_file DESC, page_id DESC NULLS LAST,
             revision."text"._VALUE DESC NULLS LAST) AS rn
    FROM wiki_pages WHERE ns = 0) WHERE rn = 1),
boxed AS (SELECT title, regexp_extract(regexp_extract(text, '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', 0) AS infobox FROM art WHERE text IS NOT NULL)
SELECT title, trim(regexp_replace(regexp_replace(regexp_replace(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*occupation[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '\[\[([^\]|]+)(?:\|[^\]]+)?\]\]', '\1', 'g'), '\{\{[^{}]*\}\}', '', 'g'), ' ') AS occupation,
       trim(regexp_replace(regexp_replace(regexp_replace(regexp_extract(infobox, '(?i)\|[\t\n\v\f\r ]*birth_?place[ \t]*=[ \t]*((?:\[\[[^\]\n]*\]\]|\{\{[^{}]*\}\}|[^\n|\[{]+|[\[{])*)', 1), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '\[\[([^\]|]+)(?:\|[^\]]+)?\]\]', '\1', 'g'), '\{\{[^{}]*\}\}', '', 'g'), ' ') AS birthplace FROM boxed WHERE infobox <> ''
