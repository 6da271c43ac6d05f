WITH running AS (
    SELECT id_evento, nu_ano_avaliacao AS ano, co_municipio AS id_municipio,
           count(*) OVER arrivals AS events, (sum(in_alfabetizado) OVER arrivals)::BIGINT AS literate,
           events >= 10 AND 2 * literate < events AS at_risk
    FROM eventos
    WHERE nu_ano_avaliacao IS NOT NULL AND co_municipio IS NOT NULL AND in_alfabetizado IN (0, 1)
    WINDOW arrivals AS (PARTITION BY nu_ano_avaliacao, co_municipio ORDER BY ts_chegada, id_evento)
)
SELECT id_evento, ano, id_municipio, if(at_risk, 'entered', 'recovered') AS alert, events, literate
FROM running
QUALIFY at_risk != lag(at_risk, 1, false) OVER (PARTITION BY ano, id_municipio ORDER BY events)
