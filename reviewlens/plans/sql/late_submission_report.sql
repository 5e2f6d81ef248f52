WITH distinct_subs AS (
  SELECT DISTINCT submission_id, epoch_us(submitted_at) AS sub_us, epoch_us(received_at) AS rec_us
  FROM review_submissions
)
SELECT DATE '1970-01-01' + CAST(floor(sub_us / 86400000000) AS INTEGER) AS event_date,
       count(*) AS submissions,
       count(*) FILTER (WHERE rec_us - sub_us > 3600000000) AS late,
       count(*) FILTER (WHERE rec_us - sub_us < 0) AS clock_skew,
       max(rec_us - sub_us) / 3600000000.0 AS max_delay_hours
FROM distinct_subs
GROUP BY 1
