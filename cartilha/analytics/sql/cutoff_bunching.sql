WITH bands AS (
    SELECT ano, id_municipio,
           count(*) FILTER (score >= 723 AND score < 738) + 0.5::DOUBLE AS far_below,
           count(*) FILTER (score >= 738 AND score < 743) AS just_below,
           count(*) FILTER (score >= 743 AND score < 748) AS just_above,
           count(*) FILTER (score >= 748 AND score < 763) + 0.5::DOUBLE AS far_above,
           1 / (1 + (far_below / far_above) ** 0.2) AS share,
           (just_below + just_above) * share * (1 - share) AS variance
    FROM $scored_students
    WHERE id_municipio IS NOT NULL
    GROUP BY ano, id_municipio
)
SELECT ano, id_municipio, just_below, just_above, (just_below + just_above) * share AS expected_above,
       (just_above - expected_above) / sqrt(variance + (variance / 5) ** 2 * (1 / far_below + 1 / far_above)) AS z,
       z > 3 AND just_above > 1.05 * expected_above AS suspect
FROM bands
WHERE just_below + just_above > 0
