WITH w AS (
  SELECT v.term, c.coefficient
  FROM saved_coefficients c JOIN saved_vocabulary v USING (term_index)
  WHERE c.coef_row = 0
), ranked AS (
  SELECT 'positive' AS direction, row_number() OVER (ORDER BY coefficient DESC, term) AS rank, term, coefficient FROM w
  UNION ALL
  SELECT 'negative', row_number() OVER (ORDER BY coefficient ASC, term), term, coefficient FROM w
)
SELECT direction, CAST(rank AS INTEGER) AS rank, term, coefficient FROM ranked WHERE rank <= 15
