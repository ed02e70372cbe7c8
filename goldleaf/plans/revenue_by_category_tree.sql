-- Quantity, revenue and lines per top-level category and subcategory, with subtotals.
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
),
lines AS (
    SELECT d.SalesOrderDetailID AS sales_order_detail_id, d.SalesOrderID AS sales_order_id,
           CAST(h.OrderDate AS DATE) AS order_date, h.CustomerID AS customer_id,
           d.ProductID AS product_id, p.Name AS product_name, c.Name AS category_name,
           d.OrderQty AS order_qty, d.UnitPrice AS unit_price, d.LineTotal AS line_total,
           p.ProductCategoryID AS product_category_id
    FROM detail d
    JOIN header h ON d.SalesOrderID = h.SalesOrderID
    JOIN product p ON d.ProductID = p.ProductID
    LEFT JOIN raw_category c ON p.ProductCategoryID = c.ProductCategoryID
),
tree AS (
    SELECT c.ProductCategoryID AS category_id, coalesce(p.Name, c.Name) AS top_category,
           c.Name AS subcategory
    FROM raw_category c LEFT JOIN raw_category p ON c.ParentProductCategoryID = p.ProductCategoryID
)
SELECT top_category, subcategory,
       CASE grouping(top_category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'top' ELSE 'all' END AS level,
       CAST(sum(order_qty) AS BIGINT) AS total_quantity, sum(line_total) AS total_revenue,
       count(*) AS order_lines
FROM lines LEFT JOIN tree ON lines.product_category_id = tree.category_id
GROUP BY ROLLUP (top_category, subcategory)
