-- Masking family of each warehouse column type.
SELECT table_catalog, table_schema, table_name, column_name, data_type, CASE trim(split_part(lower(data_type), '(', 1))
  WHEN 'varchar' THEN 'varchar' WHEN 'character varying' THEN 'varchar'
  WHEN 'nvarchar' THEN 'varchar' WHEN 'text' THEN 'varchar'
  WHEN 'char' THEN 'char' WHEN 'character' THEN 'char' WHEN 'nchar' THEN 'char' WHEN 'bpchar' THEN 'char'
  WHEN 'smallint' THEN 'smallint' WHEN 'int2' THEN 'smallint'
  WHEN 'integer' THEN 'int' WHEN 'int' THEN 'int' WHEN 'int4' THEN 'int'
  WHEN 'bigint' THEN 'bigint' WHEN 'int8' THEN 'bigint'
  WHEN 'decimal' THEN 'decimal' WHEN 'numeric' THEN 'decimal'
  WHEN 'real' THEN 'real' WHEN 'float4' THEN 'real'
  WHEN 'double precision' THEN 'double_precision' WHEN 'float8' THEN 'double_precision'
  WHEN 'float' THEN 'double_precision'
  WHEN 'date' THEN 'date'
  WHEN 'timestamp' THEN 'timestamp' WHEN 'timestamp without time zone' THEN 'timestamp'
  WHEN 'timestamptz' THEN 'timestamptz' WHEN 'timestamp with time zone' THEN 'timestamptz'
  WHEN 'time' THEN 'time' WHEN 'time without time zone' THEN 'time'
  WHEN 'timetz' THEN 'timetz' WHEN 'time with time zone' THEN 'timetz'
  WHEN 'boolean' THEN 'boolean' WHEN 'bool' THEN 'boolean'
  WHEN 'super' THEN 'super' END AS family
FROM db_columns
