WITH quintiles AS (
    SELECT year, customer_id,
        ntile(5) OVER (PARTITION BY year ORDER BY timezone('UTC', max(created_at))::DATE, customer_id) AS r,
        ntile(5) OVER (PARTITION BY year ORDER BY count(*), customer_id) AS f
    FROM shop_orders JOIN (VALUES (2025), (2026)) years(year) ON year(timezone('UTC', created_at)) < year
    WHERE status NOT IN ('cancelled', 'refunded')
    GROUP BY year, customer_id
), segments AS (
    SELECT year, customer_id,
        CASE
            WHEN 3 IN (r, f) THEN 'Average'
            WHEN r > 3 THEN if(f > 3, 'VIP', 'Promising newcomer')
            ELSE if(f > 3, 'Lapsing loyal', 'Lost')
        END AS segment
    FROM quintiles SEMI JOIN customers USING (customer_id)
)
SELECT coalesce(earlier.segment, 'None') AS segment_from, later.segment AS segment_to, count(*) AS customer_count
FROM (FROM segments WHERE year = 2026) later LEFT JOIN (FROM segments WHERE year = 2025) earlier USING (customer_id)
GROUP BY ALL
