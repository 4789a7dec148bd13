WITH train AS (
    SELECT * FROM passengers WHERE survived IS NOT NULL
), learned AS (
    SELECT
        coalesce(median(age::DOUBLE) FILTER (isfinite(age)), 0) AS usual_age,
        coalesce(median(sibsp::DOUBLE) FILTER (isfinite(sibsp)), 0) AS usual_sibsp,
        coalesce(median(parch::DOUBLE) FILTER (isfinite(parch)), 0) AS usual_parch,
        coalesce(median(fare::DOUBLE) FILTER (isfinite(fare)), 0) AS usual_fare,
        mode(pclass ORDER BY pclass) AS usual_pclass,
        mode(sex ORDER BY sex) AS usual_sex,
        mode(embarked ORDER BY embarked) AS usual_embarked,
        list_sort(list_distinct(list(pclass))) AS known_pclass,
        list_sort(list_distinct(list(sex))) AS known_sex,
        list_sort(list_distinct(list(embarked))) AS known_embarked
    FROM train
)
SELECT passenger_id, survived IS NOT NULL AS is_train,
    [
        if(isfinite(age), age, usual_age),
        if(isfinite(sibsp), sibsp, usual_sibsp),
        if(isfinite(parch), parch, usual_parch),
        if(isfinite(fare), fare, usual_fare)
    ]
    || [(known = coalesce(pclass, usual_pclass))::DOUBLE FOR known IN known_pclass]
    || [(known = coalesce(sex, usual_sex))::DOUBLE FOR known IN known_sex]
    || [(known = coalesce(embarked, usual_embarked))::DOUBLE FOR known IN known_embarked] AS features,
    NOT (
        list_contains(known_pclass, coalesce(pclass, usual_pclass))
        AND list_contains(known_sex, coalesce(sex, usual_sex))
        AND list_contains(known_embarked, coalesce(embarked, usual_embarked))
    ) AS has_unseen
FROM passengers, learned
