SELECT source_file, outcome, count(*) AS n_records FROM parsed_businesses GROUP BY ALL
