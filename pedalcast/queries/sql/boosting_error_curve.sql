SELECT n_trees, count(*) AS n_rows, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       row_number() OVER (ORDER BY mae, n_trees) = 1 AS is_best
FROM (
    SELECT unnest(generate_series(1, len(leaves)))::INT AS n_trees,
           unnest([list_sum(leaves[1:n]) FOR n IN generate_series(1, len(leaves))]) - target AS miss
    FROM ${serving_scores}
)
GROUP BY n_trees
