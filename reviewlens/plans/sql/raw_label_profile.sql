WITH counted AS (
  SELECT label_raw, count(*) AS rows FROM review_rows GROUP BY label_raw
), parsed AS (
  SELECT label_raw, rows,
         CASE WHEN regexp_full_match(regexp_replace(label_raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
                                     '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(label_raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS label_value
  FROM counted
)
SELECT label_raw, label_value,
       CASE WHEN label_value = 0 THEN 'dropped' WHEN label_value = 1 THEN 'positive' ELSE 'negative' END AS fate,
       rows
FROM parsed
