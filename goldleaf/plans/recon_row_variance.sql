-- Bronze rows against silver rows plus removals by reason.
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
removed AS (
    SELECT OrderID, Product, Category, Amount, OrderDate, CustomerID, 'null_key' AS reason
    FROM raw_sales WHERE OrderID IS NULL
    UNION ALL
    SELECT OrderID, Product, Category, Amount, OrderDate, CustomerID,
           CASE WHEN same THEN 'exact_duplicate' ELSE 'superseded' END AS reason
    FROM (
        SELECT r.*, same, row_number() OVER (PARTITION BY r.OrderID, same) AS copy
        FROM (
            SELECT r.*, (r.Product IS NOT DISTINCT FROM k.Product AND r.Category IS NOT DISTINCT FROM k.Category
                         AND r.Amount IS NOT DISTINCT FROM k.Amount AND r.OrderDate IS NOT DISTINCT FROM k.OrderDate
                         AND r.CustomerID IS NOT DISTINCT FROM k.CustomerID) AS same
            FROM raw_sales r JOIN silver k ON r.OrderID = k.OrderID
        ) r
    ) t
    WHERE NOT same OR copy > 1
)
SELECT b AS bronze_rows, s AS silver_rows, n AS null_key_rows, d AS exact_duplicate_rows, u AS superseded_rows,
       b = s + n + d + u AS passed
FROM (SELECT (SELECT count(*) FROM raw_sales) AS b, (SELECT count(*) FROM silver) AS s,
             (SELECT count(*) FROM removed WHERE reason = 'null_key') AS n,
             (SELECT count(*) FROM removed WHERE reason = 'exact_duplicate') AS d,
             (SELECT count(*) FROM removed WHERE reason = 'superseded') AS u) t
