WITH labelled AS (
  SELECT review_id AS id, review_text AS text,
         regexp_replace(label_raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
  FROM review_rows
), parsed AS (
  SELECT id, text,
         CASE WHEN regexp_full_match(trimmed, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trimmed AS DOUBLE) END AS label_value
  FROM labelled
)
SELECT id, text, CAST(label_value IS NOT DISTINCT FROM 1 AS INTEGER) AS sentiment
FROM parsed WHERE label_value IS DISTINCT FROM 0
