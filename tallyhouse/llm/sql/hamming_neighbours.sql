WITH codes AS (
    SELECT row_number() OVER () AS row_no, vec_id,
           CASE WHEN len(embedding) > 0 THEN [
               place FOR place IN generate_series(1, len(embedding))
               IF embedding[place] > 0 AND NOT isnan(embedding[place])
           ] END AS set_bits
    FROM embeddings
    WHERE vec_id IS NOT NULL
),
distances AS (
    SELECT q.row_no, q.vec_id AS query_id, r.vec_id AS neighbour_id,
           CAST(len(q.set_bits) + len(r.set_bits) - 2 * len(list_intersect(q.set_bits, r.set_bits))
                AS INT) AS distance
    FROM (SELECT * FROM codes WHERE vec_id % 50 = 0) q
    LEFT JOIN codes r ON q.set_bits IS NOT NULL AND r.set_bits IS NOT NULL
)
SELECT query_id, CAST(if(distance IS NULL, NULL, place) AS INT) AS rank, neighbour_id, distance
FROM (
    SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY distance, neighbour_id) AS place
    FROM distances
)
WHERE place <= 10
