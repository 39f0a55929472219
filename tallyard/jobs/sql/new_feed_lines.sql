-- The clean lines of the feed that the export lacks.
SELECT * FROM ${stream_sales_clean} EXCEPT SELECT * FROM ${sales_clean}
