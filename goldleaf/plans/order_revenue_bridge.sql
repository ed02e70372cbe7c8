-- Per month, how the orders' sub totals become gold revenue.
WITH orders AS (
    SELECT SalesOrderID, year(OrderDate) AS y, month(OrderDate) AS m, SubTotal
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY SalesOrderID
            ORDER BY OrderDate DESC NULLS LAST, DueDate NULLS LAST, ShipDate NULLS LAST, Status NULLS LAST,
                     CustomerID NULLS LAST, SubTotal NULLS LAST, TaxAmt NULLS LAST, Freight NULLS LAST,
                     TotalDue NULLS LAST) AS rn
        FROM raw_order_header WHERE SalesOrderID IS NOT NULL
    ) WHERE rn = 1
),
lines AS (
    SELECT SalesOrderID, ProductID, LineTotal
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY SalesOrderDetailID
            ORDER BY SalesOrderID NULLS LAST, OrderQty NULLS LAST, ProductID NULLS LAST, UnitPrice NULLS LAST,
                     UnitPriceDiscount NULLS LAST, LineTotal NULLS LAST) AS rn
        FROM raw_order_detail WHERE SalesOrderDetailID IS NOT NULL
    ) WHERE rn = 1
),
products AS (
    SELECT ProductID, Name, ProductCategoryID
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ProductID
            ORDER BY ModifiedDate DESC NULLS LAST, Name NULLS LAST, ProductNumber NULLS LAST, Color NULLS LAST,
                     StandardCost NULLS LAST, ListPrice NULLS LAST, Size NULLS LAST, Weight NULLS LAST,
                     ProductCategoryID NULLS LAST) AS rn
        FROM raw_product WHERE ProductID IS NOT NULL
    ) WHERE rn = 1
),
sums AS (SELECT SalesOrderID, sum(LineTotal) AS total FROM lines GROUP BY SalesOrderID),
parts AS (
    SELECT y, m, 'order_subtotals' AS component, 1 AS n, SubTotal AS amount FROM orders
    UNION ALL
    SELECT y, m, 'orders_without_lines', 1, -SubTotal
    FROM orders WHERE SalesOrderID NOT IN (SELECT SalesOrderID FROM lines WHERE SalesOrderID IS NOT NULL)
    UNION ALL
    SELECT y, m, 'subtotal_mismatch', 1, total - SubTotal
    FROM orders JOIN sums USING (SalesOrderID) WHERE total <> SubTotal
    UNION ALL
    SELECT y, m, 'lines_without_product', 1, -LineTotal
    FROM orders JOIN lines USING (SalesOrderID)
    WHERE ProductID IS NULL OR ProductID NOT IN (SELECT ProductID FROM products)
    UNION ALL
    SELECT y, m, 'gold_revenue', 1, sum(LineTotal)
    FROM orders JOIN lines USING (SalesOrderID) JOIN products p USING (ProductID)
    LEFT JOIN raw_category c ON c.ProductCategoryID = p.ProductCategoryID
    GROUP BY y, m, p.Name, c.Name
),
grid AS (
    SELECT y, m, component
    FROM (SELECT DISTINCT y, m FROM orders)
    CROSS JOIN (VALUES ('order_subtotals'), ('orders_without_lines'), ('subtotal_mismatch'),
                       ('lines_without_product'), ('gold_revenue')) AS names(component)
)
SELECT g.y, g.m, g.component, coalesce(sum(n), 0)::BIGINT, coalesce(sum(amount), 0)::DECIMAL(38, 4)
FROM grid g
LEFT JOIN parts p ON p.component = g.component AND p.y IS NOT DISTINCT FROM g.y AND p.m IS NOT DISTINCT FROM g.m
GROUP BY g.y, g.m, g.component
