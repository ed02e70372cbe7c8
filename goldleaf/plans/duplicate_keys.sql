-- Key values occurring in two or more rows of each extract.
SELECT 'raw_sales' AS table_name, OrderID AS key_value, count(*) AS occurrences FROM raw_sales WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING count(*) > 1
UNION ALL SELECT 'raw_customer', CustomerID, count(*) FROM raw_customer WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(*) > 1
UNION ALL SELECT 'raw_product', ProductID, count(*) FROM raw_product WHERE ProductID IS NOT NULL GROUP BY ProductID HAVING count(*) > 1
UNION ALL SELECT 'raw_order_header', SalesOrderID, count(*) FROM raw_order_header WHERE SalesOrderID IS NOT NULL GROUP BY SalesOrderID HAVING count(*) > 1
UNION ALL SELECT 'raw_order_detail', SalesOrderDetailID, count(*) FROM raw_order_detail WHERE SalesOrderDetailID IS NOT NULL GROUP BY SalesOrderDetailID HAVING count(*) > 1
