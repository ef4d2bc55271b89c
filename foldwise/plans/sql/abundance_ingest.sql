WITH sheet AS (
  SELECT DISTINCT nullif(regexp_replace(sample, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS sample_id, nullif(regexp_replace(path, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS path, nullif(regexp_replace(condition, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS condition, nullif(regexp_replace(cell, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS cell,
         nullif(regexp_replace(localization, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS localization, nullif(regexp_replace(batch, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS batch, nullif(regexp_replace(rin, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS rin
  FROM abundance_sheet),
named AS (SELECT * FROM sheet WHERE sample_id IS NOT NULL),
samples AS (SELECT * FROM named WHERE sample_id IN (SELECT sample_id FROM named GROUP BY sample_id HAVING count(*) = 1)),
arows AS (SELECT DISTINCT sample_dir, target_id, length, eff_length, est_counts, tpm FROM abundances),
akeyed AS (
  SELECT s.sample_id, a.target_id AS feature_id, count(*) AS n, max(a.length) AS length, max(a.eff_length) AS eff_length,
         max(a.est_counts) AS est_counts, max(a.tpm) AS tpm
  FROM arows a JOIN samples s ON a.sample_dir = s.path GROUP BY 1, 2),
obs AS (SELECT sample_id, feature_id, length, eff_length, est_counts, tpm FROM akeyed WHERE n = 1),
n_samples AS (SELECT count(*) AS n FROM samples),
prevalence AS (
  SELECT feature_id, (SELECT n FROM n_samples) AS n_samples, count(*) FILTER (WHERE est_counts >= 5) AS n_passing
  FROM obs GROUP BY feature_id),
filter AS (
  SELECT feature_id, CAST(n_samples AS BIGINT) AS n_samples, CAST(n_passing AS BIGINT) AS n_passing,
         n_passing / n_samples >= 0.47 AS passes
  FROM prevalence),
fobs AS (SELECT o.* FROM obs o WHERE feature_id IN (SELECT feature_id FROM filter WHERE passes)),
cref AS (
  SELECT sample_id, feature_id, ln(est_counts) AS lx, avg(ln(est_counts)) OVER (PARTITION BY feature_id) AS mlx,
         count(*) OVER (PARTITION BY feature_id) AS npos
  FROM fobs WHERE est_counts > 0),
tref AS (
  SELECT sample_id, feature_id, ln(tpm) AS lx, avg(ln(tpm)) OVER (PARTITION BY feature_id) AS mlx,
         count(*) OVER (PARTITION BY feature_id) AS npos
  FROM fobs WHERE tpm > 0),
cf AS (SELECT sample_id, exp(median(lx - mlx)) AS count_factor FROM cref WHERE npos = (SELECT n FROM n_samples) GROUP BY 1),
tf AS (SELECT sample_id, exp(median(lx - mlx)) AS tpm_factor FROM tref WHERE npos = (SELECT n FROM n_samples) GROUP BY 1),
factors AS (SELECT sample_id, count_factor, tpm_factor FROM cf FULL JOIN tf USING (sample_id)),
grid AS (
  SELECT f.feature_id, s.sample_id FROM (SELECT feature_id FROM filter WHERE passes) f CROSS JOIN samples s),
logs AS (
  SELECT g.sample_id, g.feature_id, ln(coalesce(o.est_counts, 0) / x.count_factor + 0.5) AS value
  FROM grid g LEFT JOIN obs o USING (sample_id, feature_id) JOIN factors x USING (sample_id))
SELECT sample_id, feature_id, length, eff_length, est_counts, tpm FROM obs
