WITH places AS (SELECT *, students / sum(students) OVER (PARTITION BY ano, sigla_uf) AS share FROM $public_places),
pairs AS (
    SELECT ano, sigla_uf, sum(a.share * b.share * abs(a.rate - b.rate)) AS mean_difference
    FROM places a JOIN places b USING (ano, sigla_uf) GROUP BY ALL
)
SELECT ano, sigla_uf, count(*) AS municipalities, round(max(rate) - min(rate), 6) AS spread,
       round(quantile_cont(rate, 0.1), 6) AS p10, round(quantile_cont(rate, 0.9), 6) AS p90,
       round(any_value(mean_difference) / nullif(2 * sum(share * rate), 0), 6) AS gini
FROM places JOIN pairs USING (ano, sigla_uf)
GROUP BY ano, sigla_uf
