-- Silver rows whose non-null foreign key has no parent row.
WITH header AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY OrderDate DESC NULLS LAST, DueDate ASC NULLS LAST, ShipDate ASC NULLS LAST, Status ASC NULLS LAST, CustomerID ASC NULLS LAST, SubTotal ASC NULLS LAST, TaxAmt ASC NULLS LAST, Freight ASC NULLS LAST, TotalDue ASC NULLS LAST) AS rn
        FROM raw_order_header
        WHERE SalesOrderID IS NOT NULL
    ) ranked
    WHERE rn = 1
),
product AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY ModifiedDate DESC NULLS LAST, Name ASC NULLS LAST, ProductNumber ASC NULLS LAST, Color ASC NULLS LAST, StandardCost ASC NULLS LAST, ListPrice ASC NULLS LAST, Size ASC NULLS LAST, Weight ASC NULLS LAST, ProductCategoryID ASC NULLS LAST) AS rn
        FROM raw_product
        WHERE ProductID IS NOT NULL
    ) ranked
    WHERE rn = 1
),
detail AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderDetailID ORDER BY SalesOrderID ASC NULLS LAST, OrderQty ASC NULLS LAST, ProductID ASC NULLS LAST, UnitPrice ASC NULLS LAST, UnitPriceDiscount ASC NULLS LAST, LineTotal ASC NULLS LAST) AS rn
        FROM raw_order_detail
        WHERE SalesOrderDetailID IS NOT NULL
    ) ranked
    WHERE rn = 1
)
SELECT 'detail_order' AS relation, SalesOrderDetailID AS child_id, SalesOrderID AS fk_value FROM detail
WHERE SalesOrderID IS NOT NULL AND SalesOrderID NOT IN (SELECT SalesOrderID FROM raw_order_header WHERE SalesOrderID IS NOT NULL)
UNION ALL
SELECT 'detail_product', SalesOrderDetailID, ProductID FROM detail
WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM raw_product WHERE ProductID IS NOT NULL)
UNION ALL
SELECT 'order_customer', SalesOrderID, CustomerID FROM header
WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM raw_customer WHERE CustomerID IS NOT NULL)
UNION ALL
SELECT 'product_category', ProductID, ProductCategoryID FROM product
WHERE ProductCategoryID IS NOT NULL AND ProductCategoryID NOT IN (SELECT ProductCategoryID FROM raw_category WHERE ProductCategoryID IS NOT NULL)
