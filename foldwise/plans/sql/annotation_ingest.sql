WITH ann AS (
  SELECT DISTINCT nullif(regexp_replace(target_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS feature_id, nullif(regexp_replace(ens_gene, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS gene_id, nullif(regexp_replace(transcript_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS transcript_name,
         nullif(regexp_replace(gene_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS gene_name
  FROM transcript_annotation),
ann_named AS (SELECT * FROM ann WHERE feature_id IS NOT NULL),
annotation AS (
  SELECT * FROM ann_named WHERE feature_id IN (SELECT feature_id FROM ann_named GROUP BY 1 HAVING count(*) = 1))
SELECT feature_id, gene_id, transcript_name, gene_name FROM annotation
