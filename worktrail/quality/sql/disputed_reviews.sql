WITH RECURSIVE pairs AS (
    SELECT least(left_id, right_id) AS id_a, greatest(left_id, right_id) AS id_b,
        count(*) FILTER (same_person) AS n_same,
        count(*) FILTER (NOT same_person) AS n_different,
        count(*) FILTER (same_person IS NULL) AS n_undecided
    FROM id_reviews
    WHERE left_id <> right_id AND '00000000-0000-0000-0000-000000000000' NOT IN (left_id, right_id)
    GROUP BY 1, 2
), links AS (
    SELECT unnest([id_a, id_b]) AS one, unnest([id_b, id_a]) AS other
    FROM pairs WHERE n_same > n_different
), chains(id_a, id_b, joined) AS (
    SELECT one, other, true FROM links
    UNION
    SELECT id_a, other, true FROM chains JOIN links ON one = id_b
)
SELECT id_a, id_b, n_same, n_different, n_undecided,
    CASE
        WHEN n_same > 0 AND n_different > 0 THEN 'disagreement'
        WHEN n_same + n_different = 0 THEN 'undecided'
        WHEN n_different > 0 AND joined THEN 'contradiction'
    END AS reason
FROM pairs LEFT JOIN chains USING (id_a, id_b)
WHERE reason IS NOT NULL
