WITH binary_reviews AS (
  SELECT review_id AS id, review_text AS text,
         CAST(label_value IS NOT DISTINCT FROM 1 AS INTEGER) AS sentiment
  FROM (SELECT review_id, review_text, CASE WHEN regexp_full_match(regexp_replace(label_raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(label_raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS label_value FROM review_rows)
  WHERE label_value IS DISTINCT FROM 0
), vocab AS (
  SELECT v.term, v.idf, coalesce(c.coefficient, 0.0) AS coefficient
  FROM saved_vocabulary v
  LEFT JOIN saved_coefficients c ON c.term_index = v.term_index AND c.coef_row = 0
), m AS (
  SELECT intercept FROM saved_model WHERE coef_row = 0
), docs AS (
  SELECT row_number() OVER () AS rn, id, sentiment, cleaned
  FROM (SELECT *, coalesce(trim(regexp_replace(lower(regexp_replace(text, '<[^>]+>', '', 'g')), '[^a-zA-Z]+', ' ', 'g'), ' '), '') AS cleaned FROM binary_reviews)
  WHERE cleaned <> ''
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
), ranked AS (
  SELECT sentiment, rank() OVER (ORDER BY round(p1, 12)) + (count(*) OVER (PARTITION BY round(p1, 12)) - 1) / 2.0 AS r
  FROM probs
), totals AS (
  SELECT count(*) FILTER (WHERE sentiment = 1) AS n_pos, count(*) FILTER (WHERE sentiment <> 1) AS n_neg,
         sum(r) FILTER (WHERE sentiment = 1) AS rank_sum
  FROM ranked
)
SELECT CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL
            ELSE (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS roc_auc
FROM totals
