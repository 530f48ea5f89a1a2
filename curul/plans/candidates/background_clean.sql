SELECT hoja_vida_id, money(f.inmuebles_total) AS inmuebles_total, money(f.muebles_total) AS muebles_total,
    money(f.deuda_sunat) AS deuda_sunat, money(f.aportes_electorales) AS aportes_electorales,
    len([
        amount FOR amount IN [f.inmuebles_total, f.muebles_total, f.deuda_sunat, f.aportes_electorales]
        IF amount IS NOT NULL AND money(amount) IS NULL
    ])::INT AS bad_amounts,
    coalesce(nullif(f.sancion_servir_registro, ''), 'No registra') AS sancion_servir_registro,
    if(coalesce(length(f.sancion_servir_institucion), 1) = 1, 'No registra', f.sancion_servir_institucion)
        AS sancion_servir_institucion
FROM member_side_files f
WHERE archivo = 'data_ec'
