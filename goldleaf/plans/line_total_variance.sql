-- Silver order lines whose line total differs from the exact formula.
WITH detail AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderDetailID ORDER BY SalesOrderID ASC NULLS LAST, OrderQty ASC NULLS LAST, ProductID ASC NULLS LAST, UnitPrice ASC NULLS LAST, UnitPriceDiscount ASC NULLS LAST, LineTotal ASC NULLS LAST) AS rn
        FROM raw_order_detail
        WHERE SalesOrderDetailID IS NOT NULL
    ) ranked
    WHERE rn = 1
),
exact AS (
    SELECT *, CAST(OrderQty AS HUGEINT) * CAST(UnitPrice * 10000 AS HUGEINT)
              * CAST((1 - UnitPriceDiscount) * 10000 AS HUGEINT) AS e
    FROM detail
),
expected AS (
    SELECT SalesOrderDetailID, LineTotal, CAST(sign(e) * ((abs(e) + 5000) // 10000) AS DECIMAL(38,0)) / 10000 AS x
    FROM exact
)
SELECT SalesOrderDetailID AS sales_order_detail_id, x AS expected_total, LineTotal AS line_total,
       LineTotal - x AS variance
FROM expected WHERE LineTotal <> x
