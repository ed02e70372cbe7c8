-- Rows whose copy count differs between the order header source and its landed copy.
SELECT CASE WHEN d > 0 THEN 'missing_in_bronze' ELSE 'extra_in_bronze' END AS side, CAST(abs(d) AS BIGINT) AS copies,
       sales_order_id, order_date, due_date, ship_date, status, customer_id, sub_total, tax_amount, freight, total_due
FROM (
    SELECT sales_order_id, order_date, due_date, ship_date, status, customer_id, sub_total, tax_amount, freight, total_due, sum(v) AS d FROM (
        SELECT SalesOrderID AS sales_order_id, OrderDate AS order_date, DueDate AS due_date, ShipDate AS ship_date, Status AS status, CustomerID AS customer_id, SubTotal AS sub_total, TaxAmt AS tax_amount, Freight AS freight, TotalDue AS total_due, 1 AS v FROM raw_order_header
        UNION ALL
        SELECT sales_order_id, order_date, due_date, ship_date, status, customer_id, sub_total, tax_amount, freight, total_due, -1 AS v FROM landed_order_header) u
    GROUP BY ALL) t
WHERE d <> 0
