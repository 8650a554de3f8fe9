-- uses: history_neighbours AS neighbours, measured
SELECT *, (sum(pairs) OVER (ORDER BY distance_m DESC))::bigint AS pairs_at_least
FROM (
    SELECT least(distance_m, 200) AS distance_m, count(*) AS pairs,
        count(*) FILTER (a.place_uid IS NULL AND b.place_uid IS NULL) AS free_floating_pairs
    FROM measured GROUP BY 1)
