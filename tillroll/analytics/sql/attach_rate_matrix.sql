-- uses: checks
WITH types AS (
    SELECT check_id, store, type, units > 0 AS present FROM checks
    UNPIVOT (units FOR type IN (visitors, beverage, starter, other, soup, dessert, hot_drink)))
SELECT a.store, a.type AS base_type, b.type AS attached_type,
       count(*) FILTER (a.present) AS base_checks,
       count(*) FILTER (a.present AND b.present) AS both_checks,
       coalesce(100 * both_checks / nullif(base_checks, 0), 0) AS attach_pct
FROM types a JOIN types b ON a.check_id = b.check_id AND a.type <> b.type
GROUP BY a.store, a.type, b.type
