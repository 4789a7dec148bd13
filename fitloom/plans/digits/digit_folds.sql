SELECT image_id, label, (ntile(3) OVER (ORDER BY image_id) - 1)::INT AS plain_fold,
    (ntile(3) OVER in_class - 1)::INT AS stratified_fold, row_number() OVER in_class - 1 AS class_position
FROM digit_images
WHERE usage_set = 'train' AND label IS NOT NULL
WINDOW in_class AS (PARTITION BY label ORDER BY image_id)
