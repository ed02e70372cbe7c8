-- Silver products and the product rules they break.
WITH product AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY ModifiedDate DESC NULLS LAST, Name ASC NULLS LAST, ProductNumber ASC NULLS LAST, Color ASC NULLS LAST, StandardCost ASC NULLS LAST, ListPrice ASC NULLS LAST, Size ASC NULLS LAST, Weight ASC NULLS LAST, ProductCategoryID ASC NULLS LAST) AS rn
        FROM raw_product
        WHERE ProductID IS NOT NULL
    ) ranked
    WHERE rn = 1
),
rules AS (
    SELECT ProductID AS product_id, unnest([
        CASE WHEN StandardCost < 0 THEN 'standard_cost' END,
        CASE WHEN ListPrice <= 0 THEN 'list_price' END,
        CASE WHEN Weight IS NOT NULL AND Weight <= 0 THEN 'weight' END,
        CASE WHEN ProductCategoryID IS NOT NULL AND ProductCategoryID NOT IN
             (SELECT ProductCategoryID FROM raw_category WHERE ProductCategoryID IS NOT NULL) THEN 'orphan_category' END,
        CASE WHEN Name IS NULL THEN 'not_null:product_name' END,
        CASE WHEN ProductNumber IS NULL THEN 'not_null:product_number' END,
        CASE WHEN StandardCost IS NULL THEN 'not_null:standard_cost' END,
        CASE WHEN ListPrice IS NULL THEN 'not_null:list_price' END,
        CASE WHEN ModifiedDate IS NULL THEN 'not_null:modified_date' END
    ]) AS rule
    FROM product
)
SELECT product_id, rule FROM rules WHERE rule IS NOT NULL
