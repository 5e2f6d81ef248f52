SELECT count(*) AS rows, 9 AS columns,
       CAST(count(*) FILTER (WHERE review_id IS NULL) + count(*) FILTER (WHERE label_raw IS NULL)
          + count(*) FILTER (WHERE product_code IS NULL) + count(*) FILTER (WHERE reviewer_code IS NULL)
          + count(*) FILTER (WHERE review_date IS NULL) + count(*) FILTER (WHERE review_text IS NULL)
          + count(*) FILTER (WHERE source_file IS NULL) + count(*) FILTER (WHERE line_no IS NULL)
          + count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS missing_cells
FROM review_rows
