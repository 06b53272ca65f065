-- uses: load_sales_csv
SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status <> 'ok') AS rejected_lines, min(business_date) AS first_date,
       max(business_date) AS last_date, coalesce(sum(sales), 0) AS sales
FROM (SELECT DISTINCT file_name FROM sales_csv) LEFT JOIN load_sales_csv USING (file_name)
GROUP BY file_name
