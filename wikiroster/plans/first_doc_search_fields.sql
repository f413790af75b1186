-- Fields of the smallest doc_id.
WITH fields AS (SELECT entry_id AS doc_id, 'name' AS field, name AS value FROM roster WHERE name IS NOT NULL AND name <> '' UNION ALL SELECT entry_id AS doc_id, 'born' AS field, born AS value FROM roster WHERE born IS NOT NULL AND born <> '' UNION ALL SELECT entry_id AS doc_id, 'died' AS field, died AS value FROM roster WHERE died IS NOT NULL AND died <> '' UNION ALL SELECT entry_id AS doc_id, 'gender' AS field, gender AS value FROM roster WHERE gender IS NOT NULL AND gender <> '' UNION ALL SELECT entry_id AS doc_id, 'nationality' AS field, nationality AS value FROM roster WHERE nationality IS NOT NULL AND nationality <> '' UNION ALL SELECT entry_id AS doc_id, 'occupation' AS field, occupation AS value FROM roster WHERE occupation IS NOT NULL AND occupation <> '' UNION ALL SELECT entry_id AS doc_id, 'birthplace' AS field, birthplace AS value FROM roster WHERE birthplace IS NOT NULL AND birthplace <> '' UNION ALL SELECT entry_id AS doc_id, 'description' AS field, description AS value FROM roster WHERE description IS NOT NULL AND description <> '')
SELECT DISTINCT field FROM fields WHERE doc_id = (SELECT min(entry_id) FROM roster)
