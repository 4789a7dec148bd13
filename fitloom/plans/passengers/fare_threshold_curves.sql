WITH scored AS (
    SELECT fare, survived, rank() OVER (ORDER BY fare) + (count(*) OVER (PARTITION BY fare) - 1) / 2 AS middle_rank
    FROM passengers
    WHERE survived IS NOT NULL AND isfinite(fare)
), totals AS (
    SELECT sum(survived) AS positives, sum(1 - survived) AS negatives,
        (sum(middle_rank * survived) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM scored
), curve AS (
    SELECT fare AS threshold, (sum(sum(survived)) OVER higher)::BIGINT AS tp,
        (sum(sum(1 - survived)) OVER higher)::BIGINT AS fp
    FROM scored
    GROUP BY fare
    WINDOW higher AS (ORDER BY fare DESC)
)
SELECT threshold, tp, fp, tp / (tp + fp) AS precision_rate, tp / nullif(positives, 0) AS recall_rate,
    fp / nullif(negatives, 0) AS false_positive_rate, 2 * tp / (tp + fp + positives) AS f1, roc_auc
FROM curve, totals
