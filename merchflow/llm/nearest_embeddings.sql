WITH vectors AS (
    SELECT vec_id, [floor(256 * component::DOUBLE) FOR component IN embedding] AS vector
    FROM embeddings
    WHERE len([component FOR component IN embedding IF isfinite(component)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, held.vec_id, list_inner_product(asking.vector, held.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS held ON asking.vec_id <> held.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
