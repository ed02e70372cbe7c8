-- Dashboard KPIs and revenue per category from silver against gold.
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
),
cat_means AS (SELECT CAST(sign(sum(Amount)) * ((CAST(abs(sum(Amount)) * 20000 AS HUGEINT) + 100 * count(Amount))
             // (200 * nullif(count(Amount), 0))) AS DECIMAL(38,0)) / 100 AS m FROM silver GROUP BY Category),
s AS (
    SELECT 'total_revenue' AS kpi_name, CAST(NULL AS VARCHAR) AS category, CAST((SELECT sum(Amount) FROM silver) AS DOUBLE) AS v
    UNION ALL SELECT 'total_orders', NULL, (SELECT count(*) FROM silver)
    UNION ALL SELECT 'avg_order_value', NULL, (SELECT avg(m) FROM cat_means)
    UNION ALL SELECT 'total_customers', NULL, (SELECT count(DISTINCT CustomerID) FROM silver)
    UNION ALL SELECT 'category_revenue', Category, CAST(sum(Amount) AS DOUBLE) FROM silver GROUP BY Category
),
g AS (
    SELECT 'total_revenue' AS kpi_name, CAST(NULL AS VARCHAR) AS category, CAST((SELECT sum(total_revenue) FROM by_category) AS DOUBLE) AS v
    UNION ALL SELECT 'total_orders', NULL, (SELECT coalesce(sum(total_orders), 0) FROM by_category)
    UNION ALL SELECT 'avg_order_value', NULL, (SELECT avg(avg_order_value) FROM by_category)
    UNION ALL SELECT 'total_customers', NULL, (SELECT count(CustomerID) FROM by_customer)
    UNION ALL SELECT 'category_revenue', Category, CAST(total_revenue AS DOUBLE) FROM by_category
)
SELECT coalesce(s.kpi_name, g.kpi_name) AS kpi_name, CASE WHEN s.kpi_name IS NOT NULL THEN s.category ELSE g.category END AS category,
       s.v AS silver_value, g.v AS gold_value,
       round(s.v, 2) IS NOT DISTINCT FROM round(g.v, 2) AS passed
FROM s FULL OUTER JOIN g ON s.kpi_name = g.kpi_name AND s.category IS NOT DISTINCT FROM g.category
