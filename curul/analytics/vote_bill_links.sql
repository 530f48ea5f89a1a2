SELECT fecha, hora, bill_number, (SELECT min(id) FROM proyecto_ley WHERE numero_periodo = bill_number) AS bill_id,
    votos_si >= quorum AS approved
FROM citations JOIN final_votes USING (fecha, hora)
