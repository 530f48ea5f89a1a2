SELECT person, row_number() OVER (PARTITION BY person ORDER BY agreed / shared DESC, shared DESC, peer)::INT AS place,
    peer, shared, agreed, agreed / shared AS agreement
FROM voter_pairs
QUALIFY place <= 3
