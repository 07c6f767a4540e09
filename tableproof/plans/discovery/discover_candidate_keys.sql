-- A set of columns is a bitmask of their positions; every set is counted.
WITH whole_rows AS (
    SELECT DISTINCT table_name, list(column_name ORDER BY column_position) AS names,
                    list(value_text ORDER BY column_position) AS cells
    FROM {{shop_cells}} JOIN {{shop_columns}} USING (table_name, column_name)
    GROUP BY table_name, row_no
), column_sets AS (
    SELECT table_name, mask, [mask >> bit & 1 = 1 FOR bit IN range(len(names))] AS chosen,
           array_to_string(list_where(names, chosen), ',') AS key_columns
    FROM (SELECT *, unnest(range(1, 1 << len(names))) AS mask
          FROM (SELECT DISTINCT table_name, names FROM whole_rows))
), near_keys AS (
    SELECT table_name, mask, key_columns, bit_count(mask)::INTEGER AS column_count,
           count(DISTINCT list_where(cells, chosen)) AS distinct_count, count(*) AS distinct_rows
    FROM whole_rows JOIN column_sets USING (table_name)
    GROUP BY table_name, mask, key_columns
    HAVING 1000 * distinct_count >= 995 * distinct_rows
)
SELECT 'retail_' || table_name AS table_name, * EXCLUDE (table_name, mask),
       distinct_count = distinct_rows AS is_exact
FROM near_keys AS own
WHERE NOT EXISTS (SELECT 1 FROM near_keys AS smaller
                  WHERE smaller.table_name = own.table_name
                    AND smaller.mask <> own.mask AND smaller.mask & own.mask = smaller.mask)
