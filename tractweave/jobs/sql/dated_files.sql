-- The month of every file name in either business table.
WITH stems AS (
    SELECT path, regexp_replace(regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', ''), '\s*\(\d+\)$', '') AS stem,
        regexp_extract(stem, '\d{4}') AS digits,
        MAP {'denue_09_csv': '2025-05', 'denue_inegi_09': '2016-01', 'denue_09_25022015_csv': '2015-02'}[stem] AS listed
    FROM (SELECT source_file AS path FROM business_records UNION SELECT file_path FROM business_archives)
)
SELECT path, stem,
    CASE WHEN listed IS NOT NULL THEN 'exception'
         WHEN digits[1:2] BETWEEN '01' AND '12' AND digits[3:4] >= '15' THEN 'month_year'
         WHEN digits BETWEEN '2010' AND '2025' THEN 'year'
         ELSE 'none' END AS dated_by,
    CAST(CASE dated_by WHEN 'exception' THEN listed
                       WHEN 'month_year' THEN '20' || digits[3:4] || '-' || digits[1:2]
                       WHEN 'year' THEN digits || '-01' END || '-01' AS TIMESTAMP) AS snapshot
FROM stems
