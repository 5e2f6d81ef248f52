SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS position, term FROM saved_vocabulary
