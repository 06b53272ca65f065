WITH export AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM (SELECT * REPLACE (if(isnan(quantity), NULL, quantity) AS quantity) FROM sales_export)),
lines AS (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM order_lines),
headers AS (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM order_headers),
profiles (table_name, column_name, counts) AS (
    SELECT 'sales_export', * FROM export UNPIVOT (counts FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_lines', * FROM lines UNPIVOT (counts FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_headers', * FROM headers UNPIVOT (counts FOR name IN (COLUMNS(*))))
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS missing_count,
       counts[3] AS distinct_count
FROM profiles
