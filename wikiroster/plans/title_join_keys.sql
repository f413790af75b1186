-- Join key of every distinct title.
SELECT title, trim(regexp_replace(title, '[\t\n\v\f\r ]*\([^)]+\)$', ''), ' ') AS join_key, trim(regexp_replace(title, '[\t\n\v\f\r ]*\([^)]+\)$', ''), ' ') <> title AS qualified
FROM (SELECT DISTINCT title FROM wiki_pages)
