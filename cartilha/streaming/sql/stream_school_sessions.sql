WITH marked AS (
    SELECT *, ts_envio > lag(ts_envio) OVER (PARTITION BY id_escola ORDER BY ts_envio) + INTERVAL 30 MINUTE AS starts_anew
    FROM eventos WHERE id_escola IS NOT NULL
)
SELECT id_escola, min(ts_envio) AS first_sent, max(ts_envio) AS last_sent, count(*) AS events,
       count(*) FILTER (in_alfabetizado = 1) AS literate
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY id_escola ORDER BY ts_envio) AS session_no FROM marked)
GROUP BY id_escola, session_no
