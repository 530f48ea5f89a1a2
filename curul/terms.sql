-- Relations that the SQL definitions of the jobs share.
WITH RECURSIVE
sheet_headers AS (
    SELECT libro, hoja, celdas[1:26] AS header FROM hoja_fila WHERE fila = 1
),
sheet_rows AS (
    SELECT libro, hoja, fila, header, [nullif(celdas[i], '') FOR i IN range(1, len(header) + 1)] AS cells
    FROM hoja_fila JOIN sheet_headers USING (libro, hoja)
    WHERE fila > 1
),
locations AS (
    SELECT fila, cells[1] AS ubigeo, cells[2] AS location_name, cells[5] AS seats
    FROM sheet_rows WHERE libro = 'files' AND hoja = 'location'
),
corrections AS (
    SELECT cells[1] AS kind, cells[2] AS old_value, min(cells[3]) AS new_value
    FROM sheet_rows WHERE libro = 'files' AND hoja = 'corrections' GROUP BY ALL
),
dictionaries AS (
    SELECT hoja, cells[1] AS old_name, min(cells[2]) AS new_name
    FROM sheet_rows WHERE libro = 'files' AND hoja IN ('table_names', 'column_names') GROUP BY ALL
),
ids_by_slug AS (
    SELECT hoja, cells[2] AS slug, min(cells[1]) AS id FROM sheet_rows WHERE libro = 'main' GROUP BY ALL
),
group_ids AS (
    SELECT cells[list_position(header, 'parliamentary_group_code')] AS code, min(cells[1]) AS id
    FROM sheet_rows WHERE libro = 'main' AND hoja = 'parliamentary_group' GROUP BY ALL
),
sheet_columns AS (
    SELECT h.libro, h.hoja, h.place::INT AS place, h.column_name,
        if(t.cells IS NULL, 'TEXT', t.cells[2]) AS sql_type,
        (t.cells IS NULL OR coalesce(t.cells[3] = 'TRUE', false))
            AND NOT coalesce(h.column_name = s.pk, false) AS nullable,
        coalesce(h.column_name = s.pk, false) AS is_key
    FROM (SELECT libro, hoja, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
        FROM sheet_headers) h
    JOIN (
        SELECT libro, cells[1] AS sheet, first(cells[2] ORDER BY fila) AS pk
        FROM sheet_rows WHERE hoja = 'tables' GROUP BY ALL HAVING bool_or(cells[3] = 'TRUE')
    ) s ON s.libro = h.libro AND s.sheet = h.hoja
    LEFT JOIN (
        SELECT libro, cells FROM sheet_rows WHERE hoja = 'column_type'
        QUALIFY row_number() OVER (PARTITION BY libro, cells[1] ORDER BY fila) = 1
    ) t ON t.libro = h.libro AND t.cells[1] = h.column_name
),
sheet_cells AS (
    SELECT *, CASE sql_type
        WHEN 'SMALLINT' THEN if(regexp_full_match(cell, '-?\d+'), try_cast(cell AS SMALLINT), NULL)::TEXT
        WHEN 'INTEGER' THEN if(regexp_full_match(cell, '-?\d+'), try_cast(cell AS INTEGER), NULL)::TEXT
        WHEN 'DATE' THEN valid_date(cell)::TEXT
        WHEN 'BOOLEAN' THEN if(cell IN ('TRUE', 'FALSE'), cell, NULL)
        WHEN 'UUID' THEN if(regexp_full_match(lower(cell), '[0-9a-f]{8}(-[0-9a-f]{4}){4}[0-9a-f]{8}'), lower(cell),
            NULL)
        ELSE cell END AS typed
    FROM (SELECT *, cells[place] AS cell FROM sheet_rows JOIN sheet_columns USING (libro, hoja))
),
judged_rows AS (
    SELECT libro, hoja, fila, cells, coalesce(
        fault,
        if(row_key IS NOT NULL AND fila > min(fila) OVER (PARTITION BY libro, hoja, fault, row_key), 'duplicate_key',
            'loaded')
    ) AS outcome
    FROM (
        SELECT libro, hoja, fila, cells, first(typed ORDER BY place) FILTER (is_key) AS row_key,
            CASE WHEN bool_or(cell IS NOT NULL AND typed IS NULL) THEN 'bad_type'
                WHEN bool_or(cell IS NULL AND NOT nullable) THEN 'missing_value' END AS fault
        FROM sheet_cells GROUP BY libro, hoja, fila, cells
    )
),
candidates AS (
    SELECT * EXCLUDE (full_name), slug(full_name) AS name_slug
    FROM (SELECT *, concat(id_nombres, ' ', id_apellido_paterno, ' ', id_apellido_materno) AS full_name FROM candidato)
),
members AS (
    SELECT * FROM candidates
    WHERE (hoja_vida_id NOT IN (SELECT hoja_vida_id FROM antecedente WHERE archivo = 'electos')) IS NOT TRUE
        AND regexp_matches(expediente_estado, 'IMPROCEDENTE|EXCLUSION|RENUNCI|RETIRO') IS NOT TRUE
),
members_with_office AS (
    SELECT *, CASE
        WHEN ticket = '' OR hoja_vida_id IS NULL THEN cargo_nombre
        WHEN in_congress_file THEN ticket || ' Y CONGRESISTA DE LA REPÚBLICA'
        WHEN NOT in_congress_file THEN ticket || ' Y REPRESENTANTE ANTE EL PARLAMENTO ANDINO'
        ELSE cargo_nombre END AS office
    FROM (
        SELECT *, regexp_extract(cargo_nombre, '^(PRIMER|SEGUNDO) VICEPRESIDENTE') AS ticket, hoja_vida_id IN (
            SELECT hoja_vida_id FROM candidato WHERE fuente = 'congreso' AND cargo_nombre LIKE '%VICEPRESIDENTE%'
        ) AS in_congress_file
        FROM members
    )
),
member_ids AS (
    SELECT name_slug AS slug, min(hoja_vida_id) AS id FROM members WHERE hoja_vida_id IS NOT NULL GROUP BY ALL
),
member_declarations AS (
    SELECT DISTINCT * FROM declaracion WHERE (hoja_vida_id NOT IN (SELECT hoja_vida_id FROM members)) IS NOT TRUE
),
member_side_files AS (
    SELECT * FROM antecedente WHERE (hoja_vida_id NOT IN (SELECT hoja_vida_id FROM members)) IS NOT TRUE
),
persons AS (
    SELECT congresista, slug(turned) AS person
    FROM (
        SELECT congresista, concat(split_part(congresista, ',', 2), ' ', split_part(congresista, ',', 1)) AS turned
        FROM (SELECT congresista FROM acta_congresista UNION SELECT congresista FROM firmante)
    )
),
marks AS (
    SELECT a.*, p.person, coalesce(c.new_value, p.person) AS corrected, m.id AS member_id
    FROM acta_congresista a
    JOIN persons p ON p.congresista IS NOT DISTINCT FROM a.congresista
    LEFT JOIN corrections c ON c.kind = 'mark_person' AND c.old_value = p.person
    LEFT JOIN member_ids m ON m.slug = coalesce(c.new_value, p.person)
),
usable_marks AS (
    SELECT * FROM marks WHERE valid_date(fecha) IS NOT NULL AND valid_time(hora) IS NOT NULL AND person <> ''
),
current_marks AS (
    SELECT * FROM usable_marks
    QUALIFY 1 = row_number() OVER (
        PARTITION BY tipo, fecha, hora, person
        ORDER BY recibido DESC, resultado DESC NULLS LAST, grupo_parlamentario DESC NULLS LAST
    )
),
marks_before_2025 AS (
    SELECT * FROM usable_marks WHERE recibido < '2025-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY tipo, fecha, hora, person
        ORDER BY recibido DESC, resultado DESC NULLS LAST, grupo_parlamentario DESC NULLS LAST
    )
),
ballots AS (
    SELECT * FROM current_marks WHERE tipo = 'votacion' AND resultado IN ('SI', 'NO', 'ABST')
),
voter_pairs AS (
    SELECT a.person, b.person AS peer, count(*) AS shared, count(*) FILTER (a.resultado = b.resultado) AS agreed
    FROM ballots a JOIN ballots b USING (fecha, hora)
    WHERE a.person <> b.person GROUP BY ALL HAVING count(*) >= 20
),
group_tallies AS (
    SELECT a.*, coalesce(c.new_value, a.grupo_parlamentario) AS group_code, g.id AS parliamentary_group_id
    FROM acta_grupo a
    LEFT JOIN corrections c ON c.kind = 'group_code' AND c.old_value = a.grupo_parlamentario
    LEFT JOIN group_ids g ON g.code = coalesce(c.new_value, a.grupo_parlamentario)
),
dated_votes AS (
    SELECT * FROM acta_resultado WHERE tipo = 'votacion' AND valid_date(fecha) IS NOT NULL
        AND valid_time(hora) IS NOT NULL
),
final_votes AS (
    SELECT * FROM dated_votes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY fecha, hora ORDER BY recibido DESC, votos_si DESC NULLS LAST, quorum DESC NULLS LAST
    )
),
citations AS (
    SELECT DISTINCT fecha, hora, unnest(regexp_extract_all(asunto, '\d+/\d{4}-CR')) AS bill_number FROM dated_votes
),
signatures AS (
    SELECT f.*, p.person, coalesce(c.new_value, p.person) AS corrected, m.id AS member_id
    FROM firmante f
    JOIN persons p ON p.congresista IS NOT DISTINCT FROM f.congresista
    LEFT JOIN corrections c ON c.kind = 'signer_person' AND c.old_value = p.person
    LEFT JOIN member_ids m ON m.slug = coalesce(c.new_value, p.person)
),
bills AS (
    SELECT b.*, coalesce(c.new_value, slug(b.legislatura)) AS legislature_slug,
        slug(b.ultima_comision) AS committee_slug,
        slug(b.ultimo_estado) AS status_slug, nullif(trim(b.grupo_parlamentario, ' '), '') AS group_name
    FROM proyecto_ley b
    LEFT JOIN corrections c ON c.kind = 'bill_legislature' AND c.old_value = b.numero_periodo
),
steps AS (
    SELECT *, valid_date(fecha) AS step_date, slug(estado) AS status FROM seguimiento
),
committee_steps AS (
    SELECT *, slug(committee) AS committee_slug
    FROM (
        SELECT *, unnest(string_split(comision, ';')) AS committee FROM steps WHERE comision <> ''
        UNION ALL
        SELECT *, NULL FROM steps WHERE comision IS NULL
    )
),
affiliations AS (
    SELECT * FROM (
        SELECT valid_number(dni) AS dni, valid_date(afiliacion_inicio) AS joined, org_politica AS party,
            coalesce(nullif(afiliacion_cancelacion, ''), '2021-07-27') AS ended
        FROM militancia WHERE registro = 'afiliacion'
    ) WHERE dni IS NOT NULL AND joined IS NOT NULL AND party IS NOT NULL
)
