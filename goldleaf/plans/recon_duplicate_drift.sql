-- Order ids occurring more often in the landed copy than in the source.
SELECT b.sales_order_id, coalesce(s.n, 0) AS source_count, b.n AS bronze_count
FROM (SELECT sales_order_id, count(*) AS n FROM landed_order_header WHERE sales_order_id IS NOT NULL GROUP BY 1) b
LEFT JOIN (SELECT SalesOrderID, count(*) AS n FROM raw_order_header WHERE SalesOrderID IS NOT NULL GROUP BY 1) s
       ON b.sales_order_id = s.SalesOrderID
WHERE b.n > coalesce(s.n, 0)
