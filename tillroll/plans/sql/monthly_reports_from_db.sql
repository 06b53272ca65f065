-- uses: extract_sales AS sales_export, report_figures
SELECT * FROM report_figures
