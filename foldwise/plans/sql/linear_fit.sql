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
  FROM grid g LEFT JOIN obs o USING (sample_id, feature_id) JOIN factors x USING (sample_id)),
brows AS (SELECT DISTINCT sample_dir, bootstrap_id, target_id, est_counts, tpm FROM bootstrap_abundances),
bkeyed AS (
  SELECT s.sample_id, b.bootstrap_id, b.target_id AS feature_id, count(*) AS n, max(b.est_counts) AS est_counts,
         max(b.tpm) AS tpm
  FROM brows b JOIN samples s ON b.sample_dir = s.path GROUP BY 1, 2, 3),
boots AS (SELECT sample_id, bootstrap_id, feature_id, est_counts, tpm FROM bkeyed WHERE n = 1),
reps AS (SELECT DISTINCT sample_id, bootstrap_id FROM boots),
multi AS (SELECT sample_id FROM reps GROUP BY 1 HAVING count(*) >= 2),
bgrid AS (
  SELECT f.feature_id, r.sample_id, r.bootstrap_id
  FROM (SELECT feature_id FROM filter WHERE passes) f CROSS JOIN reps r WHERE r.sample_id IN (SELECT sample_id FROM multi)),
bvals AS (
  SELECT g.feature_id, g.sample_id, ln(coalesce(b.est_counts, 0) / x.count_factor + 0.5) AS y
  FROM bgrid g LEFT JOIN boots b USING (feature_id, sample_id, bootstrap_id) JOIN factors x USING (sample_id)),
tech AS (
  SELECT feature_id, avg(v) AS tech_var FROM (SELECT feature_id, sample_id, var_samp(y) AS v FROM bvals GROUP BY 1, 2)
  GROUP BY 1), lv AS (SELECT condition AS level, row_number() OVER (ORDER BY condition) AS li FROM (SELECT DISTINCT condition FROM samples)),
y AS (SELECT l.feature_id, l.sample_id, l.value, s.condition FROM logs l JOIN samples s USING (sample_id)),
gm AS (SELECT feature_id, condition, avg(value) AS mean_g FROM y GROUP BY 1, 2),
om AS (SELECT feature_id, avg(value) AS mean_all, count(*) AS m FROM y GROUP BY 1),
base AS (SELECT g.feature_id, g.mean_g AS b0 FROM gm g JOIN lv ON g.condition = lv.level WHERE lv.li = 1),
rss_full AS (SELECT y.feature_id, sum((y.value - g.mean_g) * (y.value - g.mean_g)) AS rss FROM y JOIN gm g USING (feature_id, condition) GROUP BY 1),
rss_red AS (SELECT y.feature_id, sum((y.value - o.mean_all) * (y.value - o.mean_all)) AS rss FROM y JOIN om o USING (feature_id) GROUP BY 1),
p AS (SELECT count(*) AS p FROM lv)
SELECT 'full' AS model, b.feature_id, '(Intercept)' AS term, b.b0 AS b, r.rss, r.rss / (o.m - (SELECT p FROM p)) - t.tech_var AS raw_var
FROM base b JOIN rss_full r USING (feature_id) JOIN om o USING (feature_id) JOIN tech t USING (feature_id)
UNION ALL
SELECT 'full', g.feature_id, 'condition' || g.condition, g.mean_g - b.b0, r.rss, r.rss / (o.m - (SELECT p FROM p)) - t.tech_var
FROM gm g JOIN lv ON g.condition = lv.level JOIN base b USING (feature_id) JOIN rss_full r USING (feature_id)
JOIN om o USING (feature_id) JOIN tech t USING (feature_id) WHERE lv.li > 1
UNION ALL
SELECT 'reduced', o.feature_id, '(Intercept)', o.mean_all, r.rss, r.rss / (o.m - 1) - t.tech_var
FROM om o JOIN rss_red r USING (feature_id) JOIN tech t USING (feature_id)
