-- Every depot line that is neither empty nor a header, with its status and typed fields.
WITH stripped AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\A\x{FEFF}|\r\z', '', 'g') AS text
    FROM sales_csv_lines
),
split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM stripped
    WHERE text NOT IN (
        '',
        'transaction_id,date,product_id,customer_id,quantity,'
            || 'unit_price,discount_pct,net_revenue,unit_cost,total_cost'
    )
),
judged AS (
    SELECT
        *,
        CASE
            WHEN NOT regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),){10}') THEN 'bad_shape'
            WHEN list_count(list_filter(
                list_select(fields, [5, 6, 9, 10]),
                lambda field: field NOT SIMILAR TO '-?[0-9]+' OR try_cast(field AS BIGINT) IS NULL
            )) > 0 THEN 'bad_number'
            WHEN list_count(list_filter(
                fields[7:8], lambda field: field NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
            )) > 0 THEN 'bad_number'
            ELSE 'ok'
        END AS status
    FROM split
)
SELECT
    file_name,
    line_no,
    status,
    good[1] AS transaction_id,
    good[2] AS date,
    good[3] AS product_id,
    good[4] AS customer_id,
    good[5]::BIGINT AS quantity,
    good[6]::BIGINT AS unit_price,
    good[7]::DOUBLE AS discount_pct,
    good[8]::DOUBLE AS net_revenue,
    good[9]::BIGINT AS unit_cost,
    good[10]::BIGINT AS total_cost
FROM (SELECT *, if(status = 'ok', fields, NULL) AS good FROM judged)
