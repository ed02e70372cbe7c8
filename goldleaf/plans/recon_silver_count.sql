-- Silver rows must not exceed bronze rows.
WITH silver AS (
    SELECT OrderID, Product, Category, Amount, OrderDate, CustomerID
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY OrderID
            ORDER BY OrderDate DESC NULLS LAST, Product ASC NULLS LAST, Category ASC NULLS LAST,
                     Amount ASC NULLS LAST, CustomerID ASC NULLS LAST) AS rn
        FROM raw_sales
        WHERE OrderID IS NOT NULL
    ) ranked
    WHERE rn = 1
)
SELECT b AS bronze_rows, s AS silver_rows, s <= b AS passed
FROM (SELECT (SELECT count(*) FROM raw_sales) AS b, (SELECT count(*) FROM silver) AS s) t
