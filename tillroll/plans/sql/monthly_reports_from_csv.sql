-- uses: accepted_csv_lines AS sales_export, report_figures
SELECT * FROM report_figures
