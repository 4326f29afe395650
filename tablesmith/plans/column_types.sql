-- Position, name and Spark type name of each column.
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS dtype
FROM (DESCRIBE telco_accounts)
