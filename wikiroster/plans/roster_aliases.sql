-- Redirect titles pointing exactly at a roster name.
WITH cur AS (
  SELECT title AS alias, redirect_title AS target FROM (
    SELECT title, redirect._title AS redirect_title,
      row_number() OVER (PARTITION BY title ORDER BY revision."timestamp" DESC NULLS LAST, revision.id DESC NULLS LAST,
        dump_file DESC, redirect._title DESC NULLS LAST) AS rn
    FROM wiki_pages WHERE ns = 0) WHERE rn = 1 AND redirect_title IS NOT NULL)
SELECT r.entry_id, r.name, c.alias FROM roster r JOIN cur c ON r.name = c.target
