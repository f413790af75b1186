-- Every roster row, score 1.
SELECT entry_id AS doc_id, 1.0::DOUBLE AS score FROM roster
