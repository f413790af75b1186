-- Plain lead text before sentence cutting.
WITH art AS (
  SELECT title, page_id, rev_id, rev_timestamp, text FROM (
    SELECT title, page_id, revision.id AS rev_id, revision."timestamp" AS rev_timestamp,
           revision."text"._VALUE AS text,
           row_number() OVER (PARTITION BY title ORDER BY revision."timestamp" DESC NULLS LAST,
             revision.id DESC NULLS LAST, dump_file DESC, page_id DESC NULLS LAST,
             revision."text"._VALUE DESC NULLS LAST) AS rn
    FROM wiki_pages WHERE ns = 0) WHERE rn = 1)
SELECT title, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(regexp_replace(text, '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', '', 'g'), '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '\{\{[^{}]*\}\}', '', 'g'), '\[https?://[^\t\n\v\f\r \]]+[\t\n\v\f\r ]*([^\]]*)\]', '\1', 'g'), '\[\[(?:[^\]|]+\|)?([^\]]+)\]\]', '\1', 'g'), '\[\d+\]', '', 'g'), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g'), '[\t\n\v\f\r ]+', ' ', 'g') AS text FROM art WHERE text IS NOT NULL
