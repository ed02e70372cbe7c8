-- Summed gold order counts against silver rows.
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
by_customer AS (
    SELECT CustomerID, count(*) AS total_orders, sum(Amount) AS lifetime_value,
           CAST(sign(sum(Amount)) * ((CAST(abs(sum(Amount)) * 20000 AS HUGEINT) + 100 * count(Amount))
             // (200 * nullif(count(Amount), 0))) AS DECIMAL(38,0)) / 100 AS avg_order_value,
           min(OrderDate) AS first_order, max(OrderDate) AS last_order,
           count(DISTINCT Category) AS categories_purchased
    FROM silver GROUP BY CustomerID
)
SELECT table_name, gold_orders, silver_rows, gold_orders = silver_rows AS passed FROM (
    SELECT 'sales_by_category' AS table_name, CAST(coalesce((SELECT sum(total_orders) FROM by_category), 0) AS BIGINT) AS gold_orders,
           (SELECT count(*) FROM silver) AS silver_rows
    UNION ALL
    SELECT 'customer_summary', CAST(coalesce((SELECT sum(total_orders) FROM by_customer), 0) AS BIGINT),
           (SELECT count(*) FROM silver)) t
