-- Silver order lines and the order line rules they break.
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
rules AS (
    SELECT SalesOrderDetailID AS sales_order_detail_id, unnest([
        CASE WHEN SalesOrderID NOT IN (SELECT SalesOrderID FROM raw_order_header) THEN 'orphan_order' END,
        CASE WHEN ProductID NOT IN (SELECT ProductID FROM raw_product) THEN 'orphan_product' END,
        CASE WHEN OrderQty <= 0 THEN 'order_qty' END,
        CASE WHEN UnitPrice <= 0 THEN 'unit_price' END,
        CASE WHEN UnitPriceDiscount < 0 OR UnitPriceDiscount > 1 THEN 'discount' END,
        CASE WHEN CAST(LineTotal * 10000 AS HUGEINT) <> sign(e) * ((abs(e) + 5000) // 10000) THEN 'line_total_mismatch' END
    ]) AS rule
    FROM exact
)
SELECT sales_order_detail_id, rule FROM rules WHERE rule IS NOT NULL
