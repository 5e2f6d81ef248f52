SELECT review_id AS id, regexp_replace(review_text, '[^a-zA-Z\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g') AS text_out
FROM review_rows
