SELECT cvegeo, count(*) FILTER (NOT is_subtotal) AS n_blocks,
    coalesce(sum(pobtot) FILTER (NOT is_subtotal), 0) AS block_population,
    max(pobtot) FILTER (is_subtotal) AS subtotal_population,
    CASE WHEN subtotal_population IS NULL THEN 'no_subtotal'
         WHEN block_population < subtotal_population THEN 'blocks_lower'
         WHEN block_population > subtotal_population THEN 'blocks_higher'
         ELSE 'equal' END AS outcome
FROM parsed_census
WHERE ageb != '0000'
GROUP BY cvegeo
