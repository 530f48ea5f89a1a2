SELECT person, fecha || ' ' || hora AS vote, resultado = 'SI' AS yes
FROM ballots WHERE resultado <> 'ABST'
QUALIFY count(*) OVER (PARTITION BY person) >= 20
