SELECT review_id AS id,
       coalesce(trim(regexp_replace(lower(regexp_replace(review_text, '<[^>]+>', '', 'g')),
                                    '[^a-zA-Z]+', ' ', 'g'), ' '), '') AS cleaned
FROM review_rows
