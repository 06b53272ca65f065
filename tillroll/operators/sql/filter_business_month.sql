-- uses: conform_sales
SELECT * FROM conform_sales WHERE year(business_date) = 2023 AND month(business_date) = 6
