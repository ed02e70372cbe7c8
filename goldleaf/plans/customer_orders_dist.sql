-- Customers per number of orders, the null customer included.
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
),
by_customer AS (
    SELECT CustomerID, count(*) AS total_orders, sum(Amount) AS lifetime_value,
           CAST(sign(sum(Amount)) * ((CAST(abs(sum(Amount)) * 20000 AS HUGEINT) + 100 * count(Amount))
             // (200 * nullif(count(Amount), 0))) AS DECIMAL(38,0)) / 100 AS avg_order_value,
           min(OrderDate) AS first_order, max(OrderDate) AS last_order,
           count(DISTINCT Category) AS categories_purchased
    FROM silver GROUP BY CustomerID
)
SELECT total_orders, count(*) AS customers FROM by_customer GROUP BY total_orders
