-- uses: active_aliases, active_products
WITH RECURSIVE walk (ordinal, old_name, name, hops) AS (
    SELECT ordinal, old_name, new_name, 1 FROM active_aliases
    UNION ALL
    SELECT w.ordinal, w.old_name, a.new_name, hops + 1
    FROM walk w JOIN active_aliases a ON lower(a.old_name) = lower(w.name)
    WHERE lower(a.new_name) <> lower(w.name) AND hops <= (SELECT count(*) FROM active_aliases)),
ends AS (
    SELECT ordinal, old_name, arg_max(name, hops) AS name, max(hops) AS walked,
           walked > (SELECT count(*) FROM active_aliases) AS loops
    FROM walk GROUP BY ordinal, old_name)
SELECT ordinal, old_name, if(loops, NULL, name) AS final_name,
       if(loops, NULL, walked) AS hops, loops,
       if(loops, NULL, lower(name) IN (SELECT lower(product) FROM active_products)) AS final_listed,
       (SELECT count(*) FROM sales_export WHERE lower(product) = lower(old_name)) AS sold_lines
FROM ends
