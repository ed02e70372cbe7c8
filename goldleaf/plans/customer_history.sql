-- Every version of a customer's details with the time span in which it held.
WITH versions AS (
    SELECT CustomerID, FirstName, LastName, lower(EmailAddress) AS Email, Phone, CompanyName, ModifiedDate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY CustomerID, ModifiedDate
            ORDER BY FirstName NULLS LAST, LastName NULLS LAST, EmailAddress NULLS LAST,
                     Phone NULLS LAST, CompanyName NULLS LAST) AS rn
        FROM raw_customer
        WHERE CustomerID IS NOT NULL
    ) ranked
    WHERE rn = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate NULLS FIRST) AS n
    FROM versions
),
changed AS (
    SELECT v.*
    FROM numbered v
    LEFT JOIN numbered p ON p.CustomerID = v.CustomerID AND p.n = v.n - 1
    WHERE p.n IS NULL
       OR v.FirstName IS DISTINCT FROM p.FirstName OR v.LastName IS DISTINCT FROM p.LastName
       OR v.Email IS DISTINCT FROM p.Email OR v.Phone IS DISTINCT FROM p.Phone
       OR v.CompanyName IS DISTINCT FROM p.CompanyName
)
SELECT CustomerID, FirstName, LastName, Email, Phone, CompanyName, ModifiedDate,
       lead(ModifiedDate) OVER later, lead(n) OVER later IS NULL
FROM changed
WINDOW later AS (PARTITION BY CustomerID ORDER BY n)
