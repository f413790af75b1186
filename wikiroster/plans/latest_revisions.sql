-- Latest revision of every page_id.
SELECT page_id, rev_id, (rev_timestamp AT TIME ZONE 'UTC') AS rev_timestamp, title, ns, redirect_title, text, dump_file FROM (
  SELECT page_id, revision.id AS rev_id, revision."timestamp" AS rev_timestamp, title, ns,
         redirect._title AS redirect_title, revision."text"._VALUE AS text, dump_file,
         row_number() OVER (PARTITION BY page_id ORDER BY revision."timestamp" DESC NULLS LAST,
           revision.id DESC NULLS LAST, dump_file DESC, title DESC, ns DESC NULLS LAST,
           redirect._title DESC NULLS LAST, revision."text"._VALUE DESC NULLS LAST) AS rn
  FROM wiki_pages) WHERE rn = 1
