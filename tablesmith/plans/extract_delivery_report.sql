-- Per delivered extract file: first arrival, hours after the start of its file date,
-- number of deliveries and of distinct lines.
WITH f AS (
  SELECT file_name, min(received_at) AS first_received,
         count(DISTINCT received_at) AS n_deliveries, count(DISTINCT line_no) AS n_lines
  FROM extract_lines GROUP BY file_name
)
SELECT file_name,
       CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date,
       CAST(first_received AS TIMESTAMP) AS first_received,
       (epoch(first_received) - date_diff('day', DATE '1970-01-01', CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE)) * 86400) / 3600.0 AS delay_hours,
       CAST(n_deliveries AS BIGINT) AS n_deliveries,
       CAST(n_lines AS BIGINT) AS n_lines
FROM f
