-- The clean sale lines that can be placed in time.
SELECT * FROM ${clean_lines} WHERE sale_day IS NOT NULL
