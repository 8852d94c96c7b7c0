"""DuckDB reference SQL for the class weights. Results that depend on pixel values are tested without SQL."""

EMOTION_CLASS_WEIGHTS = """
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS class_index, n_images,
           sum(n_images) OVER () / (count(*) OVER () * n_images) AS weight
    FROM (
        SELECT split_part(file_path, '/', 2) AS label, count(*) AS n_images
        FROM face_images
        WHERE regexp_full_match(file_path, 'trainset/[^/]+/[^/]+') AND height > 0 AND width > 0
          AND bands IN ('L', 'RGB', 'BGR', 'RGBA') AND octet_length(pixels) = height::HUGEINT * width * length(bands)
        GROUP BY label
    )"""
