WITH docs AS (
  SELECT row_number() OVER () AS rn,
         coalesce(trim(regexp_replace(lower(regexp_replace(review_text, '<[^>]+>', '', 'g')), '[^a-zA-Z]+', ' ', 'g'), ' '), '') AS cleaned
  FROM review_rows
), words AS (
  SELECT DISTINCT rn, unnest(string_split(cleaned, ' ')) AS term FROM docs
), current AS (
  SELECT term, count(*) AS current_df FROM words GROUP BY term
), n AS (
  SELECT (SELECT count(*) FROM review_rows) AS n_current,
         (SELECT settings.n_train FROM saved_model WHERE coef_row = 0) AS n_saved
), joined AS (
  SELECT v.term_index, v.term, v.doc_freq AS saved_df, coalesce(c.current_df, 0) AS current_df, n.*
  FROM saved_vocabulary v LEFT JOIN current c USING (term) CROSS JOIN n
), scored AS (
  SELECT term_index, term, saved_df / n_saved AS saved_share, current_df / n_current AS current_share,
         ln(((current_df + 0.5) / (n_current + 1)) / ((saved_df + 0.5) / (n_saved + 1))) AS log_ratio
  FROM joined
)
SELECT term_index, term, saved_share, current_share, log_ratio,
       CAST(row_number() OVER (ORDER BY round(abs(log_ratio), 12) DESC, term) AS INTEGER) AS rank
FROM scored
