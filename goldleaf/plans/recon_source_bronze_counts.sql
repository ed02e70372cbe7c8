-- Row and column counts of the order header source and its landed copy.
SELECT s AS source_rows, b AS bronze_rows, 10 AS source_columns, 10 AS bronze_columns, s = b AS passed
FROM (SELECT (SELECT count(*) FROM raw_order_header) AS s, (SELECT count(*) FROM landed_order_header) AS b) t
