SELECT link, lookup_value, count(*) AS row_count, link <> 'step_status' AS blocking
FROM (
    SELECT 'mark_person' AS link, corrected AS lookup_value FROM marks WHERE member_id IS NULL
    UNION ALL SELECT 'signer_person', corrected FROM signatures WHERE member_id IS NULL
    UNION ALL SELECT 'group_code', group_code FROM group_tallies WHERE parliamentary_group_id IS NULL
    UNION ALL SELECT link, value
    FROM (
        SELECT 'bill_legislature' AS link, 'legislature' AS sheet, legislature_slug AS value FROM bills
        UNION ALL SELECT 'bill_committee', 'committee', committee_slug FROM bills WHERE ultima_comision IS NOT NULL
        UNION ALL SELECT 'step_committee', 'committee', committee_slug FROM committee_steps WHERE committee IS NOT NULL
        UNION ALL SELECT 'step_status', 'bill_status', status FROM steps WHERE estado IS NOT NULL
    )
    LEFT JOIN ids_by_slug ON hoja = sheet AND slug = value
    WHERE id IS NULL
)
GROUP BY link, lookup_value
