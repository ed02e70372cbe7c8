-- Order header rows lacking a mandatory value, with the columns they lack.
SELECT SalesOrderID AS sales_order_id,
       concat_ws(',', CASE WHEN SalesOrderID IS NULL THEN 'sales_order_id' END,
                      CASE WHEN OrderDate IS NULL THEN 'order_date' END,
                      CASE WHEN DueDate IS NULL THEN 'due_date' END,
                      CASE WHEN Status IS NULL THEN 'status' END,
                      CASE WHEN CustomerID IS NULL THEN 'customer_id' END,
                      CASE WHEN SubTotal IS NULL THEN 'sub_total' END,
                      CASE WHEN TaxAmt IS NULL THEN 'tax_amount' END,
                      CASE WHEN Freight IS NULL THEN 'freight' END,
                      CASE WHEN TotalDue IS NULL THEN 'total_due' END) AS missing_columns
FROM raw_order_header
WHERE SalesOrderID IS NULL OR OrderDate IS NULL OR DueDate IS NULL OR Status IS NULL OR CustomerID IS NULL
   OR SubTotal IS NULL OR TaxAmt IS NULL OR Freight IS NULL OR TotalDue IS NULL
