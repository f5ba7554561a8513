WITH sales AS NOT MATERIALIZED (
    SELECT
        product_id, item_type, price, shop_id, payment_type,
        location.lat AS lat, location.lon AS lon, purchased_at, feed_date,
        CASE
            WHEN location.lon BETWEEN -180 AND 180
                THEN 'Area' || (1 + len([edge FOR edge IN [-108, -36, 36, 108] IF edge <= location.lon]))
            ELSE 'Area6'
        END AS area,
        TRY_CAST(price AS DECIMAL(28, 6)) AS amount,
        make_timestamp(epoch_us(purchased_at))::DATE AS utc_day
    FROM purchases
),
demand AS (
    SELECT product_id, feed_date, count(*) AS units FROM purchases WHERE product_id IS NOT NULL GROUP BY ALL
),
levels AS (
    SELECT product_id, feed_date, min(quantity) AS quantity
    FROM stock
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
),
shortages AS (
    SELECT * FROM demand JOIN levels USING (product_id, feed_date) WHERE quantity < units
),
going_prices AS (
    SELECT product_id, feed_date, first(price ORDER BY copies DESC, price DESC) AS price, sum(copies) AS units
    FROM (SELECT product_id, feed_date, price, count(*) AS copies FROM purchases GROUP BY ALL)
    WHERE product_id IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY product_id, feed_date
),
purchase_objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS doc
    FROM purchase_feed
    WHERE NOT regexp_full_match(line, '[ \t]*')
),
purchase_lines AS (
    SELECT
        *,
        CASE WHEN json_type(doc, '$.product_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.product_id' AS BIGINT) END AS product_id,
        doc ->> '$.item_type' AS item_type,
        CASE WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.price' AS DOUBLE) END AS price,
        CASE WHEN json_type(doc, '$.shop_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.shop_id' AS BIGINT) END AS shop_id,
        doc ->> '$.payment_type' AS payment_type,
        CASE WHEN json_type(doc, '$.location.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.location.lat' AS DOUBLE) END AS lat,
        CASE WHEN json_type(doc, '$.location.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.location.lon' AS DOUBLE) END AS lon,
        CASE WHEN regexp_full_match(doc ->> '$.purchased_at', '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(doc ->> '$.purchased_at' AS TIMESTAMPTZ) END AS purchased_at
    FROM purchase_objects
),
stock_fields AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM stock_feed
    WHERE NOT regexp_full_match(line, '[ \t]*')
),
stock_lines AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(fields[list_position(header, 'product_id')], '^ *([+-]?\d+) *$', 1) AS BIGINT)
            AS product_id,
        TRY_CAST(regexp_extract(fields[list_position(header, 'quantity')], '^ *([+-]?\d+) *$', 1) AS BIGINT)
            AS quantity
    FROM (
        SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
        FROM stock_fields
        WINDOW in_file AS (PARTITION BY file_id ORDER BY line_id)
    )
),
sites AS (
    SELECT shop_id, lat, lon FROM sales
    WHERE shop_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    GROUP BY shop_id, lat, lon
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY shop_id)
)
