-- Silver orders and the order header rules they break.
WITH header AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY OrderDate DESC NULLS LAST, DueDate ASC NULLS LAST, ShipDate ASC NULLS LAST, Status ASC NULLS LAST, CustomerID ASC NULLS LAST, SubTotal ASC NULLS LAST, TaxAmt ASC NULLS LAST, Freight ASC NULLS LAST, TotalDue ASC NULLS LAST) AS rn
        FROM raw_order_header
        WHERE SalesOrderID IS NOT NULL
    ) ranked
    WHERE rn = 1
),
rules AS (
    SELECT SalesOrderID AS sales_order_id, unnest([
        CASE WHEN OrderDate IS NULL THEN 'not_null:order_date' END,
        CASE WHEN DueDate IS NULL THEN 'not_null:due_date' END,
        CASE WHEN Status IS NULL THEN 'not_null:status_code' END,
        CASE WHEN CustomerID IS NULL THEN 'not_null:customer_id' END,
        CASE WHEN SubTotal IS NULL THEN 'not_null:sub_total' END,
        CASE WHEN TaxAmt IS NULL THEN 'not_null:tax_amount' END,
        CASE WHEN Freight IS NULL THEN 'not_null:freight' END,
        CASE WHEN TotalDue IS NULL THEN 'not_null:total_due' END,
        CASE WHEN CAST(DueDate AS DATE) < CAST(OrderDate AS DATE) THEN 'due_before_order' END,
        CASE WHEN CAST(ShipDate AS DATE) < CAST(OrderDate AS DATE) THEN 'ship_before_order' END,
        CASE WHEN Status NOT BETWEEN 1 AND 6 THEN 'status_code' END,
        CASE WHEN CustomerID IS NOT NULL AND CustomerID NOT IN
             (SELECT CustomerID FROM raw_customer WHERE CustomerID IS NOT NULL) THEN 'orphan_customer' END,
        CASE WHEN SubTotal < 0 THEN 'negative:sub_total' END,
        CASE WHEN TaxAmt < 0 THEN 'negative:tax_amount' END,
        CASE WHEN Freight < 0 THEN 'negative:freight' END,
        CASE WHEN TotalDue <> SubTotal + TaxAmt + Freight THEN 'total_due_mismatch' END
    ]) AS rule
    FROM header
)
SELECT sales_order_id, rule FROM rules WHERE rule IS NOT NULL
