SELECT image_id, dx, dy, label,
    [
        if(cell // 28 - dy BETWEEN 0 AND 27 AND cell % 28 - dx BETWEEN 0 AND 27, pixels[cell - 28 * dy - dx + 1], 0)
        FOR cell IN range(784)
    ]::SMALLINT[] AS pixels
FROM digit_images, (VALUES (0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)) AS shifts (dx, dy)
WHERE usage_set = 'train'
