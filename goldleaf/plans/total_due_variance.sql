-- Silver orders whose total due differs from its parts.
WITH header AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY OrderDate DESC NULLS LAST, DueDate ASC NULLS LAST, ShipDate ASC NULLS LAST, Status ASC NULLS LAST, CustomerID ASC NULLS LAST, SubTotal ASC NULLS LAST, TaxAmt ASC NULLS LAST, Freight ASC NULLS LAST, TotalDue ASC NULLS LAST) AS rn
        FROM raw_order_header
        WHERE SalesOrderID IS NOT NULL
    ) ranked
    WHERE rn = 1
)
SELECT SalesOrderID AS sales_order_id, SubTotal + TaxAmt + Freight AS expected_total, TotalDue AS total_due,
       TotalDue - (SubTotal + TaxAmt + Freight) AS variance
FROM header
WHERE SubTotal IS NOT NULL AND TaxAmt IS NOT NULL AND Freight IS NOT NULL AND TotalDue IS NOT NULL
  AND TotalDue <> SubTotal + TaxAmt + Freight
