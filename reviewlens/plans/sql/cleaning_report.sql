WITH binary_reviews AS (
  SELECT review_id AS id, review_text AS text,
         CAST(label_value IS NOT DISTINCT FROM 1 AS INTEGER) AS sentiment
  FROM (SELECT review_id, review_text, CASE WHEN regexp_full_match(regexp_replace(label_raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(label_raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS label_value FROM review_rows)
  WHERE label_value IS DISTINCT FROM 0
)
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE coalesce(trim(regexp_replace(lower(regexp_replace(text, '<[^>]+>', '', 'g')), '[^a-zA-Z]+', ' ', 'g'), ' '), '') = '') AS rows_removed,
       count(*) FILTER (WHERE coalesce(trim(regexp_replace(lower(regexp_replace(text, '<[^>]+>', '', 'g')), '[^a-zA-Z]+', ' ', 'g'), ' '), '') <> '') AS rows_remaining
FROM binary_reviews
