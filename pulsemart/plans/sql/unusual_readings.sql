, groups AS (
    SELECT user_id, activity_id, COUNT(*) AS n, SUM(heart_rate::HUGEINT) AS s, SUM(heart_rate::HUGEINT * heart_rate) AS q
    FROM stg_heart_rates
    WHERE user_id IS NOT NULL AND activity_id IS NOT NULL AND heart_rate IS NOT NULL
    GROUP BY user_id, activity_id
)
SELECT r.user_id, r."timestamp", r.activity_id, r.heart_rate, n AS readings, s / n AS mean_heart_rate,
       sqrt((n * q - s * s)::DOUBLE) / n AS deviation
FROM stg_heart_rates r JOIN groups g ON r.user_id = g.user_id AND r.activity_id = g.activity_id
WHERE (n * r.heart_rate - s) * (n * r.heart_rate - s) > 9 * (n * q - s * s)
