-- Blank and NULL cells per roster column.
SELECT 'name' AS column_name, count(*) FILTER (WHERE (name IS NULL OR trim(name, ' ') = '')) AS blank, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) AS row_count FROM roster UNION ALL SELECT 'born' AS column_name, count(*) FILTER (WHERE (born IS NULL OR trim(born, ' ') = '')) AS blank, count(*) FILTER (WHERE born IS NULL) AS nulls, count(*) AS row_count FROM roster UNION ALL SELECT 'died' AS column_name, count(*) FILTER (WHERE (died IS NULL OR trim(died, ' ') = '')) AS blank, count(*) FILTER (WHERE died IS NULL) AS nulls, count(*) AS row_count FROM roster UNION ALL SELECT 'gender' AS column_name, count(*) FILTER (WHERE (gender IS NULL OR trim(gender, ' ') = '')) AS blank, count(*) FILTER (WHERE gender IS NULL) AS nulls, count(*) AS row_count FROM roster UNION ALL SELECT 'nationality' AS column_name, count(*) FILTER (WHERE (nationality IS NULL OR trim(nationality, ' ') = '')) AS blank, count(*) FILTER (WHERE nationality IS NULL) AS nulls, count(*) AS row_count FROM roster UNION ALL SELECT 'occupation' AS column_name, count(*) FILTER (WHERE (occupation IS NULL OR trim(occupation, ' ') = '')) AS blank, count(*) FILTER (WHERE occupation IS NULL) AS nulls, count(*) AS row_count FROM roster UNION ALL SELECT 'birthplace' AS column_name, count(*) FILTER (WHERE (birthplace IS NULL OR trim(birthplace, ' ') = '')) AS blank, count(*) FILTER (WHERE birthplace IS NULL) AS nulls, count(*) AS row_count FROM roster UNION ALL SELECT 'description' AS column_name, count(*) FILTER (WHERE (description IS NULL OR trim(description, ' ') = '')) AS blank, count(*) FILTER (WHERE description IS NULL) AS nulls, count(*) AS row_count FROM roster
