-- uses: visitor_summary
SELECT party_size AS "VisitorCount", visitors AS "Visitors", beverage AS "Beverage",
       starter AS "Starter", dessert AS "Dessert", soup AS "Soup", hot_drink AS "Hot Drink",
       soup_beverage_pct AS "SoupBeveragePerc"
FROM visitor_summary
