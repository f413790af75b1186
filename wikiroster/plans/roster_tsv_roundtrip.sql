-- The roster exactly.
SELECT entry_id, name, born, died, gender, nationality, occupation, birthplace, description FROM roster
