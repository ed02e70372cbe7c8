-- Revenue per order date.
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
daily AS (
    SELECT CAST(OrderDate AS DATE) AS order_date, count(*) AS total_orders,
           sum(Amount) AS total_revenue,
           CAST(sign(sum(Amount)) * ((CAST(abs(sum(Amount)) * 20000 AS HUGEINT) + 100 * count(Amount))
             // (200 * nullif(count(Amount), 0))) AS DECIMAL(38,0)) / 100 AS avg_order_value,
           count(DISTINCT CustomerID) AS unique_customers, count(DISTINCT Category) AS categories_sold
    FROM silver GROUP BY CAST(OrderDate AS DATE)
)
SELECT order_date, total_revenue FROM daily
