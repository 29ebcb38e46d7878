-- Department rows with a count or rate, by year and disclosure flag.
SELECT annee::INT AS annee, lower(est_diffuse) AS flag, count(*) AS n_rows, count(nombre) AS n_with_count
FROM crime_facts
WHERE starts_with(codgeo_2025, '59') AND annee IN (2016, 2022)
  AND (nombre IS NOT NULL OR taux_pour_mille IS NOT NULL)
GROUP BY ALL
