SELECT id_escola, ['Federal', 'Estadual', 'Municipal', 'Privada'][tp_dependencia] AS rede
FROM alunos WHERE tp_dependencia BETWEEN 1 AND 4
GROUP BY id_escola, tp_dependencia
QUALIFY row_number() OVER (PARTITION BY id_escola ORDER BY count(*) DESC, tp_dependencia) = 1
