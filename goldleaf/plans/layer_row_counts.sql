-- Row count of each flat sales layer table.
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
SELECT 'Bronze' AS layer, 'sales_source' AS table_name, (SELECT count(*) FROM raw_sales) AS row_count
UNION ALL SELECT 'Silver', 'sales_source', (SELECT count(*) FROM silver)
UNION ALL SELECT 'Gold', 'sales_by_category', (SELECT count(*) FROM (SELECT DISTINCT Category FROM silver))
UNION ALL SELECT 'Gold', 'daily_sales_summary', (SELECT count(*) FROM (SELECT DISTINCT CAST(OrderDate AS DATE) FROM silver))
UNION ALL SELECT 'Gold', 'customer_summary', (SELECT count(*) FROM (SELECT DISTINCT CustomerID FROM silver))
