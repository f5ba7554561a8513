WITH checked AS (
    SELECT
        *,
        CASE
            WHEN is_header THEN 'unexpected_header'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN product_id IS NULL THEN 'bad_product_id'
            WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity'
        END AS fault
    FROM stock_lines
    WHERE NOT (is_header AND line = 'product_id,quantity')
)
SELECT line_id, file_id, feed_date, coalesce(fault, 'repeated_product') AS reason, line
FROM checked
QUALIFY fault IS NOT NULL
    OR row_number() OVER (PARTITION BY feed_date, received_at, product_id, fault ORDER BY line_id) > 1
