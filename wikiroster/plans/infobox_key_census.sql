-- Per infobox template and key, the current articles carrying it.
WITH art AS (
  SELECT title, page_id, rev_id, rev_timestamp, text FROM (
    SELECT title, page_id, revision.id AS rev_id, revision."timestamp" AS rev_timestamp,
           revision."text"._VALUE AS text,
           row_number() OVER (PARTITION BY title ORDER BY revision."timestamp" DESC NULLS LAST,
             revision.id DESC NULLS LAST, dump_file DESC, page_id DESC NULLS LAST,
             revision."text"._VALUE DESC NULLS LAST) AS rn
    FROM wiki_pages WHERE ns = 0) WHERE rn = 1),
b AS (SELECT title, regexp_extract(regexp_extract(text, '(?s)^(.*?)(?:==[^=]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 1), '(?is)\{\{infobox[\t\n\v\f\r ]+.*?\n\}\}', 0) AS infobox FROM art WHERE text IS NOT NULL),
k AS (SELECT title, lower(trim(regexp_extract(infobox, '(?is)^\{\{infobox[\t\n\v\f\r ]+([^\n|}]*)', 1))) AS template,
             list_distinct(list_transform(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(regexp_extract(infobox, '(?s)^\{\{[^\n|]*(.*)\}\}$', 1), '\{\{[^{}]*\}\}', '', 'g'), '\{\{[^{}]*\}\}', '', 'g'), '\[\[([^\]|]+)(?:\|[^\]]+)?\]\]', '\1', 'g'), '\|[\t\n\v\f\r ]*([^=|\n{}\[\]]+?)[\t\n\v\f\r ]*=', 1), lambda x: lower(trim(x)))) AS keys
      FROM b WHERE infobox <> '')
SELECT template, key, count(*) AS pages FROM (SELECT template, unnest(keys) AS key FROM k) WHERE key <> '' GROUP BY template, key
