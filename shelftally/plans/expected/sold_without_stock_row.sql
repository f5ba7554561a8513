SELECT
    feed_date, product_id, units AS purchases_made,
    CASE
        WHEN feed_date NOT IN (SELECT feed_date FROM stock) THEN 'no_snapshot'
        WHEN NOT EXISTS (FROM stock WHERE product_id = demand.product_id AND feed_date = demand.feed_date)
            THEN 'not_listed'
        ELSE 'null_quantity'
    END AS reason
FROM demand ANTI JOIN levels USING (product_id, feed_date)
