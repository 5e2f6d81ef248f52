WITH docs AS (
  SELECT submission_id, coalesce(trim(regexp_replace(lower(regexp_replace(text, '<[^>]+>', '', 'g')), '[^a-zA-Z]+', ' ', 'g'), ' '), '') AS cleaned
  FROM (SELECT DISTINCT ON (submission_id) submission_id, text FROM review_submissions)
), words AS (
  SELECT submission_id, unnest(string_split(cleaned, ' ')) AS term FROM docs WHERE cleaned <> ''
), tf AS (
  SELECT submission_id, term, count(*) AS tf FROM words GROUP BY submission_id, term
), raw AS (
  SELECT submission_id, v.term_index, v.term, (1 + ln(tf)) * v.idf AS raw
  FROM tf JOIN saved_vocabulary v USING (term)
)
SELECT submission_id, term_index, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY submission_id)) AS tfidf
FROM raw
