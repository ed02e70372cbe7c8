-- Gold revenue totals against silver, to two places.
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
by_category AS (
    SELECT Category, count(*) AS total_orders, sum(Amount) AS total_revenue,
           CAST(sign(sum(Amount)) * ((CAST(abs(sum(Amount)) * 20000 AS HUGEINT) + 100 * count(Amount))
             // (200 * nullif(count(Amount), 0))) AS DECIMAL(38,0)) / 100 AS avg_order_value,
           min(Amount) AS min_order, max(Amount) AS max_order,
           count(DISTINCT CustomerID) AS unique_customers
    FROM silver GROUP BY Category
),
daily AS (
    SELECT CAST(OrderDate AS DATE) AS order_date, count(*) AS total_orders,
           sum(Amount) AS total_revenue,
           CAST(sign(sum(Amount)) * ((CAST(abs(sum(Amount)) * 20000 AS HUGEINT) + 100 * count(Amount))
             // (200 * nullif(count(Amount), 0))) AS DECIMAL(38,0)) / 100 AS avg_order_value,
           count(DISTINCT CustomerID) AS unique_customers, count(DISTINCT Category) AS categories_sold
    FROM silver GROUP BY CAST(OrderDate AS DATE)
),
by_customer AS (
    SELECT CustomerID, count(*) AS total_orders, sum(Amount) AS lifetime_value,
           CAST(sign(sum(Amount)) * ((CAST(abs(sum(Amount)) * 20000 AS HUGEINT) + 100 * count(Amount))
             // (200 * nullif(count(Amount), 0))) AS DECIMAL(38,0)) / 100 AS avg_order_value,
           min(OrderDate) AS first_order, max(OrderDate) AS last_order,
           count(DISTINCT Category) AS categories_purchased
    FROM silver GROUP BY CustomerID
)
SELECT table_name, s AS silver_revenue, g AS gold_revenue, CAST(g - s AS DECIMAL(38,2)) AS variance,
       coalesce(g - s = 0, s IS NULL AND g IS NULL) AS passed
FROM (
    SELECT 'sales_by_category' AS table_name, CAST(round((SELECT sum(Amount) FROM silver), 2) AS DECIMAL(38,2)) AS s,
           CAST(round((SELECT sum(total_revenue) FROM by_category), 2) AS DECIMAL(38,2)) AS g
    UNION ALL
    SELECT 'daily_sales_summary', CAST(round((SELECT sum(Amount) FROM silver), 2) AS DECIMAL(38,2)),
           CAST(round((SELECT sum(total_revenue) FROM daily), 2) AS DECIMAL(38,2))
    UNION ALL
    SELECT 'customer_summary', CAST(round((SELECT sum(Amount) FROM silver), 2) AS DECIMAL(38,2)),
           CAST(round((SELECT sum(lifetime_value) FROM by_customer), 2) AS DECIMAL(38,2))) t
