-- Exact ROC AUC of each external score, ties counting half.
WITH long AS (
  SELECT 'EXT_SOURCE_1' AS feature, EXT_SOURCE_1 AS s, TARGET AS y FROM application_train WHERE EXT_SOURCE_1 IS NOT NULL
  UNION ALL SELECT 'EXT_SOURCE_2', EXT_SOURCE_2, TARGET FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
  UNION ALL SELECT 'EXT_SOURCE_3', EXT_SOURCE_3, TARGET FROM application_train WHERE EXT_SOURCE_3 IS NOT NULL
),
per_score AS (
  SELECT feature, s, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y <> 1) AS n FROM long GROUP BY 1, 2
),
cum AS (
  SELECT feature, p, n,
         coalesce(sum(n) OVER (PARTITION BY feature ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
)
SELECT feature, CAST(sum(p + n) AS BIGINT) AS n_rows, CAST(sum(p) AS BIGINT) AS n_positive,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(p * (below + n / 2.0))::DOUBLE / (sum(p)::DOUBLE * sum(n)::DOUBLE) END AS auc
FROM cum GROUP BY feature
