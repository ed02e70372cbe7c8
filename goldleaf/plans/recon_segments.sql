-- Categories and days expected in gold but missing from it.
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
)
SELECT 'category' AS segment_type, Category AS segment
FROM (SELECT DISTINCT Category FROM silver WHERE Category IS NOT NULL) c
WHERE Category NOT IN (SELECT Category FROM by_category WHERE Category IS NOT NULL)
UNION ALL
SELECT 'date', strftime(d, '%Y-%m-%d')
FROM (SELECT CAST(generate_series AS DATE) AS d
      FROM generate_series((SELECT min(CAST(OrderDate AS DATE)) FROM silver)::TIMESTAMP,
                           (SELECT max(CAST(OrderDate AS DATE)) FROM silver)::TIMESTAMP, INTERVAL 1 DAY)) s
WHERE d NOT IN (SELECT order_date FROM daily WHERE order_date IS NOT NULL)
