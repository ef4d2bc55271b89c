WITH sheet AS (
  SELECT DISTINCT nullif(regexp_replace(sample_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS sample_id, nullif(regexp_replace(file_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS path, nullif(regexp_replace(condition, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS condition,
         nullif(regexp_replace(time_point, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS time_point, nullif(regexp_replace(serie, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS series
  FROM count_sheet),
named AS (SELECT * FROM sheet WHERE sample_id IS NOT NULL),
samples AS (SELECT * FROM named WHERE sample_id IN (SELECT sample_id FROM named GROUP BY sample_id HAVING count(*) = 1)),
lines AS (
  SELECT DISTINCT nullif(regexp_replace(file_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS file_name, nullif(regexp_replace(feature_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS feature_id, CAST(raw_count AS BIGINT) AS raw_count
  FROM count_lines),
id_lines AS (SELECT * FROM lines WHERE feature_id IS NOT NULL ),
keyed AS (
  SELECT s.sample_id, l.feature_id, count(*) AS n_lines, count(l.raw_count) AS n_readable,
         min(l.raw_count) AS min_count, max(l.raw_count) AS raw_count
  FROM id_lines l JOIN samples s ON l.file_name = s.path GROUP BY 1, 2),
clean AS (
  SELECT k.sample_id, k.feature_id, k.raw_count, s.condition, s.time_point, s.series
  FROM keyed k JOIN samples s USING (sample_id)
  WHERE n_lines = 1 AND n_readable = 1 AND min_count >= 0),
totals AS (
  SELECT s.sample_id,
         coalesce(sum(c.raw_count) FILTER (NOT starts_with(c.feature_id, '__')), 0)::BIGINT AS assigned,
         max(c.raw_count) FILTER (c.feature_id = '__no_feature') AS no_feature,
         max(c.raw_count) FILTER (c.feature_id = '__ambiguous') AS ambiguous,
         max(c.raw_count) FILTER (c.feature_id = '__too_low_aQual') AS too_low_aqual,
         max(c.raw_count) FILTER (c.feature_id = '__not_aligned') AS not_aligned,
         max(c.raw_count) FILTER (c.feature_id = '__alignment_not_unique') AS alignment_not_unique,
         coalesce(sum(c.raw_count) FILTER (NOT starts_with(c.feature_id, '__') AND contains(c.feature_id, 'ERCC')), 0) AS spiked,
         count(*) FILTER (NOT starts_with(c.feature_id, '__') AND c.raw_count > 0) AS n_detected
  FROM samples s LEFT JOIN clean c USING (sample_id) GROUP BY 1)
SELECT sample_id, assigned, no_feature, ambiguous, too_low_aqual, not_aligned, alignment_not_unique,
       assigned::DOUBLE / nullif(assigned + no_feature + ambiguous + too_low_aqual + not_aligned + alignment_not_unique, 0) AS assigned_share,
       spiked::DOUBLE / nullif(assigned, 0) AS spike_in_share, n_detected
FROM totals
