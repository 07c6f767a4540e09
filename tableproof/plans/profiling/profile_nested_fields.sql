WITH slots AS (
    SELECT 'tags[]' AS field_path, product_id, unnest(tags) AS cell FROM retail_products
    UNION ALL SELECT 'attributes[].attr_name', product_id, unnest(attributes).attr_name
              FROM retail_products
    UNION ALL SELECT 'attributes[].attr_value', product_id, unnest(attributes).attr_value
              FROM retail_products
    UNION ALL SELECT 'dimensions.length_cm', product_id, dimensions.length_cm FROM retail_products
    UNION ALL SELECT 'dimensions.width_cm', product_id, dimensions.width_cm FROM retail_products
    UNION ALL SELECT 'dimensions.height_cm', product_id, dimensions.height_cm FROM retail_products
), commonest AS (
    SELECT field_path, cell AS top_value, count(*) AS n
    FROM slots
    WHERE cell IS NOT NULL
    GROUP BY field_path, cell
    QUALIFY row_number() OVER (PARTITION BY field_path ORDER BY n DESC, cell) = 1
)
SELECT field_path, count(product_id) AS slot_count, count(product_id) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(DISTINCT product_id) FILTER (cell IS NOT NULL) AS product_count,
       top_value, coalesce(n, 0) AS top_count
FROM unnest(['tags[]', 'attributes[].attr_name', 'attributes[].attr_value', 'dimensions.length_cm',
             'dimensions.width_cm', 'dimensions.height_cm']) AS paths(field_path)
LEFT JOIN slots USING (field_path)
LEFT JOIN commonest USING (field_path)
GROUP BY ALL
