SELECT ano, sigla_uf, cutoff, count(*) AS students, count(*) FILTER (score >= cutoff) AS at_or_above,
       100 * at_or_above / students AS rate, rank() OVER (PARTITION BY ano, cutoff ORDER BY rate DESC) AS state_rank
FROM (SELECT ano, sigla_uf, score, unnest(range(700, 791))::INT AS cutoff FROM $scored_students)
WHERE sigla_uf IS NOT NULL
GROUP BY ano, sigla_uf, cutoff
