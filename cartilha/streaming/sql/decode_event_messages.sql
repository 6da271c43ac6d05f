WITH bodies AS (
    SELECT id_mensagem, CASE WHEN json_valid(corpo) THEN CASE WHEN json_type(corpo) = 'OBJECT' THEN corpo END END AS body
    FROM mensagens
),
written AS (
    SELECT *, body ->> 'SG_UF' AS sg_uf,
           json_extract_string(body, ['NU_ANO_AVALIACAO', 'CO_MUNICIPIO', 'ID_ALUNO', 'ID_ESCOLA',
                                      'VL_PROFICIENCIA_LP', 'IN_ALFABETIZADO']) AS numbers
    FROM bodies
)
SELECT id_mensagem,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN len([n FOR n IN numbers IF n IS NOT NULL AND try_cast(n AS DOUBLE) IS NULL]) > 0 THEN 'bad_field'
            ELSE 'ok' END AS status,
       try_cast(numbers[1] AS INT) AS nu_ano_avaliacao, sg_uf, try_cast(numbers[2] AS BIGINT) AS co_municipio,
       try_cast(numbers[3] AS BIGINT) AS id_aluno, try_cast(numbers[4] AS BIGINT) AS id_escola,
       try_cast(numbers[5] AS DOUBLE) AS vl_proficiencia_lp, try_cast(numbers[6] AS INT) AS in_alfabetizado
FROM written
