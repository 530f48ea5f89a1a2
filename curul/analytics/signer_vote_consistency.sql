SELECT person, count(*) AS votes, count(*) FILTER (resultado = 'SI') AS supported,
    count(*) FILTER (resultado = 'NO') AS opposed, count(*) FILTER (resultado = 'ABST') AS abstained,
    count(*) FILTER ((resultado IN ('SI', 'NO', 'ABST')) IS NOT TRUE) AS missed
FROM current_marks
JOIN (
    SELECT DISTINCT fecha, hora, person
    FROM citations JOIN proyecto_ley ON numero_periodo = bill_number JOIN signatures ON proyecto_ley_id = id
) USING (fecha, hora, person)
WHERE tipo = 'votacion'
GROUP BY person
