WITH ids AS (
    SELECT 'retail_' || table_name AS table_name, column_name, value_text
    FROM {{shop_cells}} JOIN {{shop_columns}} USING (table_name, column_name)
    WHERE data_type = 'bigint' AND value_text IS NOT NULL
    UNION ALL SELECT 'retail_products', 'product_id', product_id::VARCHAR FROM retail_products
), distinct_ids AS (
    SELECT *, count(*) OVER same_column AS n, sum(count(*)) OVER same_column AS filled_rows
    FROM ids
    GROUP BY table_name, column_name, value_text
    WINDOW same_column AS (PARTITION BY table_name, column_name)
)
SELECT child.table_name AS child_table, child.column_name AS child_column,
       parent.table_name AS parent_table, parent.column_name AS parent_column,
       child.n AS child_values, parent.n AS parent_values, count(*) AS shared_values,
       count(*) / child.n AS containment, parent.n / parent.filled_rows AS parent_uniqueness,
       100 * count(*) >= 95 * child.n AND 100 * parent.n >= 95 * parent.filled_rows AS is_candidate
FROM distinct_ids AS child JOIN distinct_ids AS parent USING (value_text)
WHERE child.table_name <> parent.table_name
GROUP BY child_table, child_column, parent_table, parent_column, child.n, parent.n,
         parent.filled_rows
