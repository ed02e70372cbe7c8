-- Silver customers and the customer rules they break.
WITH customer AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC NULLS LAST, FirstName ASC NULLS LAST, LastName ASC NULLS LAST, EmailAddress ASC NULLS LAST, Phone ASC NULLS LAST, CompanyName ASC NULLS LAST) AS rn
        FROM raw_customer
        WHERE CustomerID IS NOT NULL
    ) ranked
    WHERE rn = 1
),
rules AS (
    SELECT CustomerID AS customer_id, unnest([
        CASE WHEN FirstName IS NULL THEN 'not_null:first_name' END,
        CASE WHEN LastName IS NULL THEN 'not_null:last_name' END,
        CASE WHEN ModifiedDate IS NULL THEN 'not_null:modified_date' END,
        CASE WHEN EmailAddress IS NOT NULL
              AND NOT regexp_full_match(lower(EmailAddress), '[^@\s]+@[^@\s]+\.[^@\s]+') THEN 'email_format' END
    ]) AS rule
    FROM customer
)
SELECT customer_id, rule FROM rules WHERE rule IS NOT NULL
