-- Order-weighted mean order value over all silver orders with an amount, half up to 2 places.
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
SELECT CAST(sign(sum(Amount)) * ((CAST(abs(sum(Amount)) * 20000 AS HUGEINT) + 100 * count(Amount))
             // (200 * nullif(count(Amount), 0))) AS DECIMAL(38,0)) / 100 AS avg_order_value
FROM silver
