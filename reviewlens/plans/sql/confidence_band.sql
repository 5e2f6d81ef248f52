WITH vocab AS (
  SELECT v.term, v.idf, coalesce(c.coefficient, 0.0) AS coefficient
  FROM saved_vocabulary v
  LEFT JOIN saved_coefficients c ON c.term_index = v.term_index AND c.coef_row = 0
), m AS (
  SELECT intercept FROM saved_model WHERE coef_row = 0
), docs AS (
  SELECT row_number() OVER () AS rn, submission_id, coalesce(trim(regexp_replace(lower(regexp_replace(text, '<[^>]+>', '', 'g')), '[^a-zA-Z]+', ' ', 'g'), ' '), '') AS cleaned
  FROM (SELECT DISTINCT ON (submission_id) submission_id, text FROM review_submissions)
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
SELECT submission_id, greatest(p1, 1.0 - p1) AS confidence, CASE WHEN greatest(p1, 1.0 - p1) >= 0.9 THEN 'Very High' WHEN greatest(p1, 1.0 - p1) >= 0.75 THEN 'High' WHEN greatest(p1, 1.0 - p1) >= 0.6 THEN 'Moderate' ELSE 'Low' END AS band
FROM probs WHERE cleaned <> ''
