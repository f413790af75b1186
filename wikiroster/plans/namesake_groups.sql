-- Names held by two or more roster rows.
SELECT name, count(*) AS entries, list_sort(list(entry_id)) AS entry_ids
FROM roster WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
