-- The ten products with the most order lines (exact counts).
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ProductID ASC NULLS LAST) AS INTEGER) AS rank,
           ProductID, count(*) AS lines
    FROM raw_order_detail GROUP BY ProductID) t
WHERE rank <= 10
