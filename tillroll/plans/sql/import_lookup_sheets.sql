WITH records AS (
    SELECT sheet, line_no, regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1) AS raw,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields,
           if(sheet = 'alias_map', fields, NULL) AS a, if(sheet = 'product_map', fields, NULL) AS p,
           if(sheet = 'store_map', fields, NULL) AS s
    FROM lookup_sheets
    WHERE sheet = 'alias_map' OR sheet IN ('product_map', 'store_map') AND line_no <> 1)
SELECT sheet AS lookup, line_no AS ordinal, fields[1] AS name, a[2] AS new_name,
       p[2] AS product_type, p[3] AS category, p[4] AS product_group, p[5] AS detail,
       s[2] AS region, s[3] AS ownership,
       CASE WHEN fields[1] IS NULL THEN 'no_key'
            WHEN sheet = 'alias_map' AND a[2] IS NULL THEN 'no_target'
            WHEN line_no > min(line_no) OVER (PARTITION BY sheet, lower(fields[1]), a[2] IS NULL)
            THEN 'shadowed' ELSE 'active' END AS status
FROM records
