WITH charts AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY units DESC, product_id) AS rank
    FROM (
        SELECT date_trunc('week', feed_date)::DATE AS week_start, product_id, sum(units)::BIGINT AS units
        FROM demand GROUP BY ALL
    )
)
SELECT
    this.week_start, this.rank, this.product_id, this.units,
    earlier.rank AS previous_rank, earlier.units AS previous_units
FROM charts AS this
LEFT JOIN charts AS earlier ON earlier.product_id = this.product_id AND earlier.week_start = this.week_start - 7
WHERE this.rank <= 10
