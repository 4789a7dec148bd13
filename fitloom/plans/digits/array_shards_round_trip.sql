SELECT unnest(['npy', 'npz', 'raw', 'text']) AS shard_format, image_id, len(pixels)::INT AS n_values,
    list_sum(pixels)::BIGINT AS pixel_sum,
    list_sum(list_transform(pixels, lambda pixel, place: pixel * place))::BIGINT AS weighted_sum
FROM digit_images
