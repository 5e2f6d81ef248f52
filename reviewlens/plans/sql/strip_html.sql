SELECT review_id AS id, regexp_replace(review_text, '<[^>]+>', '', 'g') AS text_out
FROM review_rows
