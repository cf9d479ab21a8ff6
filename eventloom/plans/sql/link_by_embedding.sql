vecs AS (
    SELECT entity_id, kind, block, embedding::DOUBLE[] AS e
    FROM text_vectors WHERE block IS NOT NULL AND embedding IS NOT NULL
),
normed AS (
    SELECT *, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS nrm FROM vecs
),
units AS (
    SELECT entity_id, kind, block, list_transform(e, lambda x: x / nrm) AS u FROM normed WHERE nrm > 0
),
pairs AS (
    SELECT c.entity_id AS comment_id, t.entity_id AS ticket_id, list_dot_product(c.u, t.u) AS cosine
    FROM units c JOIN units t ON c.block = t.block AND c.kind = 'comment' AND t.kind = 'ticket'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY cosine DESC, ticket_id) AS rank FROM pairs
)
SELECT comment_id, rank::INTEGER AS rank, ticket_id, cosine FROM ranked WHERE rank <= 3
