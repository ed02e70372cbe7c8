-- Landed order header rows without a load timestamp.
SELECT count(*) AS rows, count(*) - count(load_timestamp) AS missing, count(*) = count(load_timestamp) AS passed
FROM landed_order_header
