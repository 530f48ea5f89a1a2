WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY fecha, hora, grupo_parlamentario) AS of_group,
        count(*) OVER (PARTITION BY fecha, hora, grupo_parlamentario, resultado) AS alike
    FROM ballots WHERE grupo_parlamentario IS NOT NULL
),
under_a_line AS (
    SELECT person, 2 * alike <= of_group AS differs FROM counted WHERE of_group >= 3
    QUALIFY 2 * max(alike) OVER (PARTITION BY fecha, hora, grupo_parlamentario) > of_group
)
SELECT person, count(*) AS ballots, count(*) FILTER (differs) AS dissents,
    count(*) FILTER (differs) / count(*) * 100 AS dissent_percentage
FROM under_a_line GROUP BY person
