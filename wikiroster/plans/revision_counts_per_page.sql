-- Per page: deliveries, distinct revisions, timestamp span, dump files.
SELECT page_id, count(*) AS row_count, count(DISTINCT revision.id) AS revisions,
       (min(revision."timestamp") AT TIME ZONE 'UTC') AS first_timestamp,
       (max(revision."timestamp") AT TIME ZONE 'UTC') AS last_timestamp,
       count(DISTINCT dump_file) AS dump_files
FROM wiki_pages GROUP BY page_id
