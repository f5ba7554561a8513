SELECT
    line_id, file_id, feed_date,
    CASE
        WHEN doc IS NULL THEN 'broken_json'
        WHEN (product_id IS NULL AND json_type(doc, '$.product_id') <> 'NULL')
            OR (shop_id IS NULL AND json_type(doc, '$.shop_id') <> 'NULL')
            OR (price IS NULL AND json_type(doc, '$.price') <> 'NULL')
            OR (lat IS NULL AND json_type(doc, '$.location.lat') <> 'NULL')
            OR (lon IS NULL AND json_type(doc, '$.location.lon') <> 'NULL')
            OR json_type(doc, '$.item_type') NOT IN ('NULL', 'VARCHAR')
            OR json_type(doc, '$.payment_type') NOT IN ('NULL', 'VARCHAR')
            OR json_type(doc, '$.location') NOT IN ('NULL', 'OBJECT')
            THEN 'wrong_type'
        WHEN product_id IS NULL OR price IS NULL OR shop_id IS NULL THEN 'missing_field'
        WHEN lon NOT BETWEEN -180 AND 180 THEN 'bad_longitude'
    END AS reason,
    line
FROM purchase_lines
WHERE reason IS NOT NULL
