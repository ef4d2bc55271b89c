WITH sheet AS (
  SELECT DISTINCT nullif(regexp_replace(sample_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS sample_id, nullif(regexp_replace(file_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS path, nullif(regexp_replace(condition, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS condition,
         nullif(regexp_replace(time_point, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS time_point, nullif(regexp_replace(serie, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS series
  FROM count_sheet),
named AS (SELECT * FROM sheet WHERE sample_id IS NOT NULL),
samples AS (SELECT * FROM named WHERE sample_id IN (SELECT sample_id FROM named GROUP BY sample_id HAVING count(*) = 1)),
lines AS (
  SELECT DISTINCT nullif(regexp_replace(file_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS file_name, nullif(regexp_replace(feature_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS feature_id, CAST(raw_count AS BIGINT) AS raw_count
  FROM count_lines),
feature_lines AS (SELECT * FROM lines WHERE feature_id IS NOT NULL AND NOT starts_with(feature_id, '__')),
keyed AS (
  SELECT s.sample_id, l.feature_id, count(*) AS n_lines, count(l.raw_count) AS n_readable,
         min(l.raw_count) AS min_count, max(l.raw_count) AS raw_count
  FROM feature_lines l JOIN samples s ON l.file_name = s.path GROUP BY 1, 2),
clean AS (
  SELECT k.sample_id, k.feature_id, k.raw_count, s.condition, s.time_point, s.series
  FROM keyed k JOIN samples s USING (sample_id)
  WHERE n_lines = 1 AND n_readable = 1 AND min_count >= 0),
with_data AS (SELECT * FROM samples WHERE sample_id IN (SELECT sample_id FROM clean)),
cohorts AS (
  SELECT 'time_point=' || time_point AS cohort_id, sample_id, condition FROM with_data WHERE time_point IS NOT NULL
  UNION
  SELECT 'serie=' || series AS cohort_id, sample_id, condition FROM with_data WHERE series IS NOT NULL),
summary AS (
  SELECT cohort_id, CAST(count(DISTINCT sample_id) AS BIGINT) AS n_samples,
         CAST(count(DISTINCT condition) AS BIGINT) AS n_conditions
  FROM cohorts GROUP BY cohort_id)
SELECT cohort_id, sample_id, condition FROM cohorts
