SELECT review_id AS id, review_text AS text, label_raw AS label
FROM review_rows
