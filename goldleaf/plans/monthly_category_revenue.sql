-- Revenue and orders per month and category with the monthly share.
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
monthly AS (
    SELECT CAST(year(OrderDate) AS INTEGER) AS order_year, CAST(month(OrderDate) AS INTEGER) AS order_month,
           Category, count(*) AS total_orders, sum(Amount) AS total_revenue
    FROM silver WHERE OrderDate IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT order_year, order_month, Category, total_orders, total_revenue,
       CASE WHEN sum(total_revenue) OVER (PARTITION BY order_year, order_month) <> 0
            THEN total_revenue / sum(total_revenue) OVER (PARTITION BY order_year, order_month) END AS revenue_share
FROM monthly
