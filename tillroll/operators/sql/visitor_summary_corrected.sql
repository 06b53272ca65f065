-- uses: with_party_size
WITH labels (party_size, row_no) AS (
    VALUES ('0 Visitors', 1), ('1 Visitors', 2), ('2 Visitors', 3), ('3 Visitors', 4),
           ('4 Visitors', 5), ('4+ Visitors', 6), ('Total', 7)),
members AS (
    SELECT * FROM with_party_size
    UNION ALL SELECT * REPLACE ('Total' AS party_size) FROM with_party_size)
SELECT party_size, row_no,
       coalesce(sum(visitors), 0) AS visitors, coalesce(sum(beverage), 0) AS beverage,
       coalesce(sum(starter), 0) AS starter, coalesce(sum(dessert), 0) AS dessert,
       coalesce(sum(soup), 0) AS soup, coalesce(sum(hot_drink), 0) AS hot_drink,
       coalesce(avg(if(m.beverage > 0, 100, 0)) FILTER (m.soup > 0), 0) AS soup_beverage_pct
FROM labels LEFT JOIN members m USING (party_size) GROUP BY party_size, row_no
