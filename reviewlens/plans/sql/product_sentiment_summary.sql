WITH vocab AS (
  SELECT v.term, v.idf, coalesce(c.coefficient, 0.0) AS coefficient
  FROM saved_vocabulary v
  LEFT JOIN saved_coefficients c ON c.term_index = v.term_index AND c.coef_row = 0
), m AS (
  SELECT intercept FROM saved_model WHERE coef_row = 0
), distinct_rows AS (
  SELECT DISTINCT ON (review_id) review_id, review_text, product_code, label_raw FROM review_rows
), docs AS (
  SELECT row_number() OVER () AS rn, review_id AS id,
         nullif(upper(regexp_replace(product_code, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS product_code,
         CASE WHEN regexp_full_match(regexp_replace(label_raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(label_raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS label_value,
         coalesce(trim(regexp_replace(lower(regexp_replace(review_text, '<[^>]+>', '', 'g')), '[^a-zA-Z]+', ' ', 'g'), ' '), '') AS cleaned
  FROM distinct_rows
), words AS (
  SELECT rn, unnest(string_split(cleaned, ' ')) AS term FROM docs WHERE cleaned <> ''
), tf AS (
  SELECT rn, term, count(*) AS tf FROM words GROUP BY rn, term
), weights AS (
  SELECT rn, (1 + ln(tf)) * idf AS raw, coefficient FROM tf JOIN vocab USING (term)
), sums AS (
  SELECT rn, sum(raw * raw) AS n2, sum(raw * coefficient) AS dot FROM weights GROUP BY rn
), scored AS (
  SELECT d.*, m.intercept + coalesce(s.dot / sqrt(s.n2), 0.0) AS margin
  FROM docs d CROSS JOIN m LEFT JOIN sums s USING (rn)
), probs AS (
  SELECT *, 1.0 / (1.0 + exp(-margin)) AS p1 FROM scored
)
SELECT product_code, count(*) AS reviews,
       count(*) FILTER (WHERE cleaned <> '') AS scored,
       count(*) FILTER (WHERE cleaned <> '' AND margin <= 0) AS predicted_negative,
       avg(p1) FILTER (WHERE cleaned <> '') AS mean_p_positive,
       count(*) FILTER (WHERE label_value = -1) AS labelled_negative,
       count(*) FILTER (WHERE label_value = 1) AS labelled_positive
FROM probs GROUP BY product_code
