WITH fields AS (
    SELECT *, regexp_replace(raw_value, '^ +| +$', '', 'g') AS text
    FROM (UNPIVOT staged_products ON product_id, category_id, brand_id, stock_qty, price, weight_kg, created_at, is_active
        INTO NAME column_name VALUE raw_value)
), tested AS (
    SELECT row_id, column_name, raw_value,
        CASE
            WHEN column_name = 'is_active' THEN regexp_full_match(text, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]')
            WHEN column_name = 'created_at' THEN length(text) = 19 AND text NOT LIKE '0000%'
                AND strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM text
            WHEN column_name IN ('price', 'weight_kg') THEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
            ELSE regexp_full_match(text, '[+-]?[0-9]+')
        END AS readable,
        CASE
            WHEN column_name = 'price' THEN TRY_CAST(text AS DECIMAL(38, 2)) BETWEEN -99999999.99 AND 99999999.99
            WHEN column_name = 'weight_kg' THEN TRY_CAST(text AS DECIMAL(38, 3)) BETWEEN -9999.999 AND 9999.999
            WHEN column_name = 'stock_qty' THEN TRY_CAST(text AS INT) IS NOT NULL
            ELSE column_name NOT LIKE '%_id' OR TRY_CAST(text AS BIGINT) IS NOT NULL
        END IS TRUE AS fits
    FROM fields
)
SELECT row_id, column_name, if(readable, 'overflow', 'unreadable') AS problem, raw_value FROM tested WHERE NOT (readable AND fits)
