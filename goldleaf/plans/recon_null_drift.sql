-- Nulls per key and date column in the order header source and its landed copy.
SELECT column_name, source_nulls, bronze_nulls, bronze_nulls <= source_nulls AS passed FROM (
    SELECT 'sales_order_id' AS column_name, (SELECT count(*) - count(SalesOrderID) FROM raw_order_header) AS source_nulls,
           (SELECT count(*) - count(sales_order_id) FROM landed_order_header) AS bronze_nulls
    UNION ALL SELECT 'customer_id', (SELECT count(*) - count(CustomerID) FROM raw_order_header), (SELECT count(*) - count(customer_id) FROM landed_order_header)
    UNION ALL SELECT 'order_date', (SELECT count(*) - count(OrderDate) FROM raw_order_header), (SELECT count(*) - count(order_date) FROM landed_order_header)
    UNION ALL SELECT 'due_date', (SELECT count(*) - count(DueDate) FROM raw_order_header), (SELECT count(*) - count(due_date) FROM landed_order_header)
    UNION ALL SELECT 'ship_date', (SELECT count(*) - count(ShipDate) FROM raw_order_header), (SELECT count(*) - count(ship_date) FROM landed_order_header)) t
