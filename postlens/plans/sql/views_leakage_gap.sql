-- Both stored models on each platform of the archive. The AUC is the rank-sum statistic.
-- uses: archived_subjects AS subjects, margins
WITH scores AS (
    SELECT
        subject, model_name, coalesce(platform, 'unknown') AS platform, engagement_class,
        round(margin, 9) AS score, (score > 0)::INT AS prediction
    FROM margins JOIN subjects USING (subject)
    WHERE model_name IN ('full', 'draft')
),
ranked AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        sum(prediction) OVER (PARTITION BY subject) = 1 AS is_disputed
    FROM scores
    WINDOW rising AS (PARTITION BY platform, model_name ORDER BY score)
),
measured AS (
    SELECT
        platform, model_name, count(*) AS n_posts, count(*) FILTER (is_disputed) AS n_disagree,
        coalesce(2 * sum(prediction * engagement_class) / nullif(sum(prediction + engagement_class), 0), 0) AS f1,
        (sum(mid_rank * engagement_class) - sum(engagement_class) * (sum(engagement_class) + 1) / 2)
        / nullif(sum(engagement_class) * sum(1 - engagement_class), 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT platform, f.n_posts, f.n_disagree, f.f1 AS f1_full, d.f1 AS f1_draft, f.auc AS auc_full, d.auc AS auc_draft
FROM measured AS f JOIN measured AS d USING (platform)
WHERE f.model_name = 'full' AND d.model_name = 'draft'
